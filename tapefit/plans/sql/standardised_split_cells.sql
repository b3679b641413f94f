WITH measured AS (
    SELECT *,
        (row_number() OVER (series ORDER BY obs_date))::INT AS day_no,
        count(*) OVER series AS n_days,
        avg(x) OVER series AS mean_x,
        avg(y) OVER series AS mean_y,
        if(min(x) OVER series = max(x) OVER series, 1, stddev_pop(x) OVER series) AS sd_x,
        if(min(y) OVER series = max(y) OVER series, 1, stddev_pop(y) OVER series) AS sd_y
    FROM {{prepare_target_matrices}}
    WINDOW series AS (PARTITION BY ticker, target_name, input_name)
), denoised AS (
    SELECT *, list_transform(
        [(x - mean_x) / sd_x, (y - mean_y) / sd_y, mean_x, sd_x, mean_y, sd_y],
        lambda figure: if(abs(figure) < 1e-9, 0, figure)) AS figures
    FROM measured
)
SELECT ticker, target_name, obs_date, input_name, day_no,
    day_no <= n_days - 3 * n_days // 10 AS is_train,
    figures[1] AS x_scaled, figures[2] AS y_scaled,
    figures[3] AS x_mean, figures[4] AS x_sd, figures[5] AS y_mean, figures[6] AS y_sd
FROM denoised
