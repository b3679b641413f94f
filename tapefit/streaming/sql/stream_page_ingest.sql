SELECT ticker, page_date, record_no, fetch_id, field_name, alert_value, value1, value2
FROM {{allowed_records}}
WHERE fetch_id IN (
    SELECT last(fetch_id ORDER BY fetched_at, fetch_id)
    FROM scanner_pages SEMI JOIN watchlists USING (ticker)
    WHERE http_status = 200
    GROUP BY ticker, page_date
)
