SELECT row_id, ticker, file_month, saved_at, obs_date, alert_filter_name AS field_name,
    alert_number AS alert_value, value1, value2
FROM {{parsed_lines}}
WHERE obs_date IS NOT NULL AND alert_filter_name <> ''
