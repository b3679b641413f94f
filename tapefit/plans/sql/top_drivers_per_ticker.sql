SELECT ticker, ticker_date,
    (row_number() OVER (
        PARTITION BY ticker, ticker_date
        ORDER BY r2_value DESC, abs(coefficient_value) DESC, row_id))::INT AS driver_rank,
    target_field, coefficient_field, r2_value, coefficient_value
FROM {{upsert_result_files}}
WHERE fit_method = 'linear' AND r2_value > 0 AND r2_value < 1 AND coefficient_value IS NOT NULL
QUALIFY driver_rank <= 5
