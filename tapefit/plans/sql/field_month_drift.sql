WITH months AS (
    SELECT ticker, field_name, date_trunc('month', obs_date) AS first_day, count(*)::INT AS n_days,
        avg(measure) AS centre, if(stddev_pop(measure) < 1e-9, 0, stddev_pop(measure)) AS spread
    FROM (SELECT *, coalesce(alert_value, value1) AS measure FROM {{daily_field_cells}})
    WHERE measure IS NOT NULL
    GROUP BY ALL
), shifted AS (
    SELECT later.*, (later.centre - earlier.centre) / nullif(earlier.spread, 0) AS moved
    FROM months AS later
    LEFT JOIN months AS earlier ON earlier.ticker = later.ticker
        AND earlier.field_name = later.field_name
        AND earlier.first_day + INTERVAL 1 MONTH = later.first_day
)
SELECT ticker, field_name, strftime(first_day, '%Y%m') AS obs_month, n_days,
    if(abs(centre) < 1e-9, 0, centre) AS mean_value, spread AS sd_value,
    if(abs(moved) < 1e-9, 0, moved) AS shift
FROM shifted
