SELECT ticker, target_name, row_id, obs_date, actual, predicted, coalesce(score, 0) AS r2_value,
    target_name || ', R2='
        || regexp_replace(replace(printf('%.2f', r2_value), '-0.00', '0.00'), '0$', '') AS title
FROM {{wanted_charts}} AS charts JOIN {{prediction_points}} AS points USING (ticker, file_name)
WHERE has_results AND obs_date IS NOT NULL
