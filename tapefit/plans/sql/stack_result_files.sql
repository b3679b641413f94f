SELECT DISTINCT row_id, ticker, file_name, ticker_date, target_field,
    if(coefficient_field IS NULL, 'search', 'linear') AS fit_method,
    if(isfinite(r2_value), r2_value, NULL) AS r2_value,
    coefficient_field,
    if(coefficient_field IS NOT NULL AND isfinite(coefficient_value), coefficient_value, NULL)
        AS coefficient_value
FROM past_results
WHERE file_name LIKE '%.csv' AND NOT contains(lower(file_name), '_combined.csv')
