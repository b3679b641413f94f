SELECT ticker, obs_date, field_name,
    arg_max_null(line.alert_value, row_id) AS alert_value,
    arg_min_null(line.value1, row_id) AS value1,
    arg_min_null(line.value2, row_id) AS value2,
    count(*) AS n_rows,
    count(DISTINCT [line.alert_value, line.value1, line.value2]) AS n_variants
FROM {{load_observations}} AS line
GROUP BY ticker, obs_date, field_name
