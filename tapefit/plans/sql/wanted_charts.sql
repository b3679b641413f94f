-- Each watched ticker and target with its prediction file's name and the month's score.
WITH main_files AS (
    SELECT * FROM past_results WHERE file_name = ticker || '_InputToTarget_202109_regr_results.csv'
)
SELECT ticker, target_name,
    regexp_replace(ticker || target_field, '[!-/:-@\[\]-`{-~]', '', 'g') || 'PREDICTIONS.csv'
        AS file_name,
    ticker IN (SELECT ticker FROM main_files) AS has_results,
    if(isfinite(first_score), first_score, NULL) AS score
FROM {{watched_models}} AS models
LEFT JOIN (
    SELECT ticker, target_field, arg_min_null(r2_value, row_id) AS first_score
    FROM main_files GROUP BY ALL
) AS scores USING (ticker, target_field)
