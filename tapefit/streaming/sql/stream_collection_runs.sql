WITH requests AS (
    SELECT *, epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER (
        PARTITION BY ticker ORDER BY fetched_at, fetch_id) AS pause
    FROM (
        SELECT DISTINCT fetch_id, ticker, fetched_at, http_status IS DISTINCT FROM 200 AS failed
        FROM scanner_pages
    )
), numbered AS (
    SELECT *, count(*) FILTER (pause > 60000000) OVER (
        PARTITION BY ticker ORDER BY fetched_at, fetch_id) AS run_no
    FROM requests
)
SELECT ticker, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS n_requests,
    count(*) FILTER (failed) AS n_failed, last(failed ORDER BY fetched_at, fetch_id) AS broke_off
FROM numbered GROUP BY ticker, run_no
