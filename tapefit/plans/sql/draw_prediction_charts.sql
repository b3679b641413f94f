SELECT ticker, count(DISTINCT target_name)::INT AS n_panels,
    count(DISTINCT (target_name, obs_date)) AS n_days
FROM {{prediction_chart_series}}
GROUP BY ticker
