-- The daily values of each watched ticker-month's role columns.
WITH roles AS (
    SELECT alert_filter_name AS field_name, lower(min(input_target)) AS side
    FROM field_roles WHERE input_target IN ('Input', 'Target') GROUP BY ALL
), counting AS (
    SELECT *, row_id = min(row_id) OVER (PARTITION BY ticker, file_month, obs_date, side) AS is_first
    FROM {{load_observations}} JOIN roles USING (field_name)
    WHERE ticker IN (SELECT ticker FROM watchlists)
    QUALIFY row_id = max(row_id) OVER (PARTITION BY ticker, file_month, obs_date, field_name)
)
SELECT ticker, file_month, side, field_name AS column_name, obs_date,
    CASE WHEN side = 'input' THEN alert_value WHEN is_first THEN value2 ELSE value1 END AS cell
FROM counting
UNION ALL
SELECT ticker, file_month, side, field_name || '_Max', obs_date, if(is_first, NULL, value2)
FROM counting WHERE side = 'target'
