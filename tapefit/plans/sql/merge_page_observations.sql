WITH stored AS (
    SELECT ticker, file_month, obs_date, alert_value, value1, value2
    FROM {{replace_month_downloads}}
), collected AS (
    SELECT ticker, file_month, strptime(right(ticker_date, 8), '%Y%m%d')::DATE AS obs_date,
        alert_value, value1, value2
    FROM {{collect_month_observations}}
), merged AS (
    SELECT *, true AS is_new FROM collected
    UNION ALL
    SELECT *, false FROM stored ANTI JOIN collected USING (ticker, file_month)
)
SELECT ticker, file_month,
    CASE WHEN NOT is_new THEN 'kept' WHEN n_stored IS NULL THEN 'inserted' ELSE 'replaced' END
        AS outcome,
    coalesce(n_stored, 0) AS rows_before,
    count(*) AS rows_after,
    count(DISTINCT obs_date)::INT AS n_days,
    max(obs_date) AS last_date,
    count(alert_value) + count(value1) + count(value2) AS n_values
FROM merged
LEFT JOIN (SELECT ticker, file_month, count(*) AS n_stored FROM stored GROUP BY ALL)
    USING (ticker, file_month)
GROUP BY ticker, file_month, is_new, n_stored
