WITH steps AS (
    SELECT *, coefficient_value AS weight, lag(coefficient_value) OVER (
        PARTITION BY ticker, target_field, coefficient_field ORDER BY ticker_date) AS earlier
    FROM {{upsert_result_files}}
    WHERE fit_method = 'linear' AND coefficient_value IS NOT NULL
)
SELECT ticker, target_field, coefficient_field, count(*)::INT AS n_months,
    min(weight) AS min_value, max(weight) AS max_value, arg_max(weight, ticker_date) AS latest_value,
    max(abs(weight - earlier)) AS largest_step,
    (count(*) FILTER (weight > 0 AND earlier < 0 OR weight < 0 AND earlier > 0))::INT AS sign_flips
FROM steps
GROUP BY ALL
HAVING count(*) >= 2
