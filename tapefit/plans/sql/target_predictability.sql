SELECT fit_method, target_field, coalesce(fits.ticker_date, 'all') AS ticker_date,
    count(*) AS n_fits,
    count(*) FILTER (r2_value IS NULL) AS n_unscored,
    count(*) FILTER (r2_value <= 0) AS n_failed,
    count(*) FILTER (r2_value > 0 AND r2_value < 1) AS n_on_board,
    count(*) FILTER (r2_value >= 1) AS n_perfect,
    median(r2_value) AS median_r2_value
FROM {{fit_scores}} AS fits
GROUP BY fit_method, target_field, ROLLUP (fits.ticker_date)
