SELECT ticker, page_date, ticker || '_' || strftime(page_date, '%Y%m%d') AS ticker_date,
    epoch(page_date)::BIGINT + 3 * 3600 AS epoch_seconds,
    'https://scanner.example/day?symbol=' || ticker || '&start_date=' || epoch_seconds AS url
FROM (
    SELECT ticker, DATE '2021-10-01' + unnest(range(29))::INT AS page_date
    FROM (SELECT DISTINCT ticker FROM watchlists WHERE ticker <> '')
)
