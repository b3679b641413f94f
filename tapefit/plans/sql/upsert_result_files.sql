WITH lines AS (
    SELECT DISTINCT *, if(coefficient_field IS NULL, 'search', 'linear') AS fit_method
    FROM past_results
    WHERE file_name LIKE '%.csv' AND NOT contains(lower(file_name), '_combined.csv')
), newest AS (
    SELECT * FROM lines
    QUALIFY rank() OVER (
        PARTITION BY ticker, ticker_date, target_field, fit_method
        ORDER BY saved_at DESC, file_name DESC) = 1
), remaining AS (
    SELECT *, first_value(r2_value) OVER (
        PARTITION BY ticker, ticker_date, target_field, fit_method ORDER BY row_id) AS score
    FROM newest
    QUALIFY row_id = min(row_id) OVER (
        PARTITION BY ticker, ticker_date, target_field, coefficient_field)
)
SELECT row_id, ticker, ticker_date, target_field, fit_method,
    if(isfinite(score), score, NULL) AS r2_value, coefficient_field,
    if(isfinite(coefficient_value), coefficient_value, NULL) AS coefficient_value
FROM remaining
