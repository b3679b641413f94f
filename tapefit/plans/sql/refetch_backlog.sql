SELECT ticker, page_date,
    CASE WHEN count(fetch_id) = 0 THEN 'never_requested' ELSE 'failed' END AS reason,
    count(DISTINCT fetch_id) AS n_attempts,
    max(fetched_at) AS last_fetched_at,
    last(http_status ORDER BY fetched_at, fetch_id) AS last_status
FROM {{request_manifest}} LEFT JOIN scanner_pages USING (ticker, page_date)
GROUP BY ticker, page_date
HAVING count(*) FILTER (http_status = 200) = 0
