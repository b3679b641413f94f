SELECT ticker, obs_date, field_name, min(row_id) AS first_row_id, max(row_id) AS last_row_id,
    arg_max_null(alert_value, row_id) AS alert_value,
    arg_min_null(value1, row_id) AS value1,
    arg_min_null(value2, row_id) AS value2
FROM {{load_observations}}
GROUP BY ticker, obs_date, field_name
