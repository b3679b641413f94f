WITH days AS (
    SELECT *, actual - predicted AS miss FROM {{prediction_points}}
    WHERE obs_date IS NOT NULL AND miss IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY ticker, file_name, obs_date)
), steps AS (
    SELECT *, actual - lag(actual) OVER (PARTITION BY ticker, file_name ORDER BY obs_date) AS step
    FROM days
), series AS (
    SELECT ticker, file_name, count(*)::INT AS n_days, [
        sqrt(avg(miss * miss)),
        median(abs(miss)),
        CASE WHEN count(*) = 1 THEN NULL
             WHEN min(actual) = max(actual) THEN if(max(abs(miss)) < 1e-9, 1, 0)
             ELSE 1 - avg(miss * miss) / var_pop(actual) END,
        sqrt(avg(step * step))] AS exact
    FROM steps GROUP BY ticker, file_name
)
SELECT ticker, file_name, n_days,
    figures[1] AS rmse, figures[2] AS median_abs_error, figures[3] AS r2, figures[4] AS naive_rmse
FROM (
    SELECT *, list_transform(exact, lambda figure: if(abs(figure) < 1e-9, 0, figure)) AS figures
    FROM series
)
