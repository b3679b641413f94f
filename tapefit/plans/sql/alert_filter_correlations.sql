WITH cells AS {{daily_field_cells}}, roles AS (
    SELECT alert_filter_name AS field_name, min(input_target) AS role
    FROM field_roles WHERE input_target IN ('Input', 'Target') GROUP BY ALL
), inputs AS (
    SELECT ticker, obs_date, field_name AS input_name, alert_value
    FROM cells JOIN roles USING (field_name) WHERE role = 'Input'
), targets AS (
    SELECT ticker, obs_date, field_name AS target_field, value1 AS y
    FROM cells JOIN roles USING (field_name) SEMI JOIN inputs USING (ticker, obs_date)
    WHERE role = 'Target' AND value1 IS NOT NULL
), days AS (
    SELECT ticker, target_field, input_name, coalesce(alert_value, 0) AS x, y
    FROM targets
    JOIN (SELECT DISTINCT ticker, input_name FROM inputs) USING (ticker)
    LEFT JOIN inputs USING (ticker, obs_date, input_name)
)
SELECT ticker, target_field, input_name, count(*)::INT AS n_days,
    if(abs(corr(x, y)) < 1e-9, 0, corr(x, y)) AS correlation
FROM days
GROUP BY ALL
HAVING count(*) >= 10 AND min(x) < max(x) AND min(y) < max(y)
