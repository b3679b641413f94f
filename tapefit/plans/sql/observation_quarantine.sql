WITH lines AS (
    SELECT *, obs_date IS NULL OR coalesce(alert_filter_name, '') = '' AS row_dropped
    FROM {{parsed_lines}}
), faults (row_id, column_name, reason, raw_text) AS (
    SELECT row_id, 'ticker_date', 'bad_date', ticker_date FROM lines WHERE obs_date IS NULL
    UNION ALL
    SELECT row_id, 'ticker_date', 'ticker_mismatch', ticker_date FROM lines
    WHERE obs_date IS NOT NULL AND left(ticker_date, -8) <> ticker || '_'
    UNION ALL
    SELECT row_id, 'alert_filter_name', 'no_name', alert_filter_name FROM lines
    WHERE coalesce(alert_filter_name, '') = ''
    UNION ALL
    SELECT row_id, 'alert_value', 'not_a_number', alert_value FROM lines
    WHERE trim(alert_value, ' ') <> '' AND alert_number IS NULL
    UNION ALL
    SELECT row_id, 'filter_value1', 'not_a_number', filter_value1 FROM lines
    WHERE trim(filter_value1, ' ') <> '' AND value1 IS NULL
    UNION ALL
    SELECT row_id, 'filter_value2', 'not_a_number', filter_value2 FROM lines
    WHERE trim(filter_value2, ' ') <> '' AND value2 IS NULL
)
SELECT row_id, column_name, ticker, file_month, reason, raw_text, row_dropped
FROM faults JOIN lines USING (row_id)
