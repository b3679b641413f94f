-- Every prediction line once; null for impossible days and values that aren't finite.
SELECT DISTINCT row_id, ticker, file_name,
    CASE WHEN date_value BETWEEN 10000000 AND 99999999
         THEN try_strptime(date_value::VARCHAR, '%Y%m%d')::DATE END AS obs_date,
    if(isfinite(actual), actual, NULL) AS actual,
    if(isfinite(predicted), predicted, NULL) AS predicted
FROM past_predictions
