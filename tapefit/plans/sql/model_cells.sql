-- Each model's daily input and target values. `scope` is a file month, or 'history' for all.
WITH lines AS (
    SELECT *, unnest(if(file_month LIKE '202%', [file_month, 'history'], [file_month])) AS scope
    FROM {{load_observations}} SEMI JOIN watchlists USING (ticker)
), pairs AS {{catalog_pairs}}, targets AS (
    SELECT target_name, target_field FROM pairs
    GROUP BY ALL HAVING NOT bool_or(input_name = target_field)
)
SELECT scope, ticker, target_name, 'input' AS side, field_name AS column_name, obs_date,
    arg_max_null(alert_value, row_id) AS cell
FROM lines JOIN pairs ON field_name = input_name
GROUP BY ALL
UNION ALL
SELECT scope, ticker, target_name, 'target', field_name, obs_date, arg_min_null(value1, row_id)
FROM lines JOIN targets ON field_name = target_field
GROUP BY ALL
