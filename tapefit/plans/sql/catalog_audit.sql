WITH filled AS (
    SELECT field_name,
        list(DISTINCT ticker) FILTER (alert_value IS NOT NULL) AS as_input,
        list(DISTINCT ticker) FILTER (value1 IS NOT NULL) AS as_target
    FROM {{load_observations}} GROUP BY ALL
), counted AS (
    SELECT target_name, input_name,
        (row_number() OVER (PARTITION BY target_name ORDER BY line_no))::INT AS input_pos,
        target_field,
        input_name IN (SELECT alert FROM alert_names WHERE alert IS NOT NULL) AS allowed,
        coalesce(len(inputs.as_input), 0) AS input_tickers,
        coalesce(len(targets.as_target), 0) AS target_tickers,
        coalesce(len(list_intersect(inputs.as_input, targets.as_target)), 0) AS both_tickers
    FROM {{catalog_pairs}} AS pairs
    LEFT JOIN filled AS inputs ON inputs.field_name = input_name
    LEFT JOIN filled AS targets ON targets.field_name = target_field
)
SELECT *,
    CASE WHEN bool_or(input_name = target_field) OVER (PARTITION BY target_name)
             THEN 'target_is_input'
         WHEN target_tickers = 0 THEN 'target_unfilled'
         WHEN input_tickers = 0 THEN 'input_unfilled'
         ELSE 'ok' END AS verdict
FROM counted
