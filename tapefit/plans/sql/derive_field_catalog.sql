WITH pairs AS (
    SELECT target_field, coefficient_field AS input_name, count(*) AS n_fits,
        count(DISTINCT ticker) AS n_tickers, count(*) FILTER (coefficient_value > 0) AS n_positive,
        median(abs(coefficient_value)) AS median_abs
    FROM {{upsert_result_files}}
    WHERE fit_method = 'linear' AND r2_value > 0 AND r2_value < 1 AND coefficient_value IS NOT NULL
    GROUP BY ALL
)
SELECT target_field, input_name,
    (row_number() OVER (PARTITION BY target_field ORDER BY median_abs DESC, input_name))::INT
        AS input_pos,
    n_fits, n_tickers, n_positive, median_abs
FROM pairs
QUALIFY input_pos <= 10
