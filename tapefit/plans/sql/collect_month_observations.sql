WITH broken AS (
    SELECT ticker, strftime(page_date, '%Y%m') AS file_month
    FROM scanner_pages
    GROUP BY ticker, page_date
    HAVING count(*) FILTER (http_status = 200) = 0
), lines AS (
    SELECT ticker, strftime(page_date, '%Y%m') AS file_month,
        ticker || '_' || strftime(page_date, '%Y%m%d') AS ticker_date,
        record_no, field_name, alert_value, value1, value2
    FROM {{stream_page_ingest}}
)
SELECT * FROM lines ANTI JOIN broken USING (ticker, file_month)
