SELECT to_timestamp(epoch_us(fetched_at) // 3600000000 * 3600) AS window_start,
    count(*) AS n_requests,
    count(*) FILTER (http_status = 200) AS n_ok,
    count(*) FILTER (http_status IS NULL) AS n_no_answer,
    count(*) FILTER (http_status <> 200) AS n_errors,
    count(*) FILTER (http_status = 200 AND NOT has_records) AS n_empty
FROM (
    SELECT DISTINCT fetch_id, fetched_at, http_status,
        fetch_id IN (SELECT fetch_id FROM {{extract_page_records}}) AS has_records
    FROM scanner_pages
)
GROUP BY ALL
