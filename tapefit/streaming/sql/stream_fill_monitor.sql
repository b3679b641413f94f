WITH cells AS (
    SELECT ticker, file_month, obs_date, field_name, arg_max_null(alert_value, row_id) AS cell
    FROM {{load_observations}}
    WHERE field_name IN (SELECT alert_filter_name FROM field_roles WHERE input_target = 'Input')
    GROUP BY ALL
)
SELECT ticker, file_month, field_name AS input_name, n_input_days, count(cell)::INT AS n_filled,
    count(cell) >= greatest(1, floor(0.7::DOUBLE * n_input_days)) AS kept
FROM cells
JOIN (SELECT ticker, file_month, count(DISTINCT obs_date)::INT AS n_input_days FROM cells GROUP BY ALL)
    USING (ticker, file_month)
GROUP BY ticker, file_month, field_name, n_input_days
