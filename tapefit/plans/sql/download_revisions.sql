WITH downloads AS (
    SELECT ticker, file_month, saved_at, list(cell) AS cells, list(cell || content) AS contents
    FROM (
        SELECT ticker, file_month, saved_at, obs_date || md5(field_name) AS cell,
            arg_max([alert_value + 0, value1 + 0, value2 + 0]::VARCHAR, row_id) AS content
        FROM {{load_observations}} GROUP BY ALL
    )
    GROUP BY ALL
), pairs AS (
    SELECT *, lag(saved_at) OVER month AS previous_saved_at,
        len(lag(cells) OVER month) AS n_previous,
        len(list_intersect(cells, lag(cells) OVER month)) AS n_shared,
        len(list_intersect(contents, lag(contents) OVER month)) AS n_same
    FROM downloads
    WINDOW month AS (PARTITION BY ticker, file_month ORDER BY saved_at)
)
SELECT ticker, file_month, saved_at, previous_saved_at, len(cells) - n_shared AS n_added,
    n_previous - n_shared AS n_removed, n_shared - n_same AS n_changed, n_same
FROM pairs WHERE previous_saved_at IS NOT NULL
