SELECT ticker, target_name, side, column_name, n_input_days, n_filled, n_needed,
    CASE WHEN n_filled = 0 THEN 'empty' WHEN kept THEN 'kept' ELSE 'sparse' END AS verdict
FROM {{model_columns}}
WHERE scope = 'history' AND n_input_days > 0
