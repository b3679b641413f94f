WITH fits AS {{fit_scores}}
SELECT ticker, ticker_date, target_field,
    searched.r2_value AS search_r2_value, plain.r2_value AS linear_r2_value,
    search_r2_value * abs(search_r2_value) - linear_r2_value * abs(linear_r2_value) AS r2_gain,
    CASE WHEN search_r2_value IS NULL AND linear_r2_value IS NULL THEN 'none'
         WHEN search_r2_value > linear_r2_value OR linear_r2_value IS NULL THEN 'search'
         ELSE 'linear' END AS winner
FROM (SELECT * FROM fits WHERE fit_method = 'search') AS searched
LEFT JOIN (SELECT * FROM fits WHERE fit_method = 'linear') AS plain
    USING (ticker, ticker_date, target_field)
