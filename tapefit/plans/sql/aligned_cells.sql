-- The kept inputs of every model on its aligned days, before gaps are filled.
WITH columns AS (
    SELECT *, bool_or(side = 'target' AND kept) OVER (PARTITION BY scope, ticker, target_name)
        AS target_kept
    FROM {{model_columns}}
)
SELECT scope, ticker, target_name, obs_date, column_name AS input_name, line_no, cell AS x, y,
    target_kept
FROM columns
JOIN {{model_days}} AS days USING (scope, ticker, target_name)
LEFT JOIN {{model_cells}} AS cells USING (scope, ticker, target_name, side, column_name, obs_date)
WHERE side = 'input' AND kept AND has_input AND has_target
