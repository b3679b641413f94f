WITH facts AS (
    SELECT ticker, list_name FROM watchlists WHERE ticker IS NOT NULL
    UNION ALL BY NAME SELECT ticker FROM observations
    UNION ALL BY NAME SELECT ticker, file_month, obs_date FROM {{load_observations}}
    UNION ALL BY NAME SELECT ticker, page_date, http_status FROM scanner_pages
), tickers AS (
    SELECT ticker, count(DISTINCT list_name) AS n_lists, count(DISTINCT file_month)::INT AS n_months,
        max(obs_date) AS last_observed, max(page_date) FILTER (http_status = 200) AS last_page
    FROM facts GROUP BY ALL
)
SELECT *,
    CASE WHEN n_lists = 0 THEN 'unlisted'
         WHEN last_observed IS NULL AND last_page IS NULL THEN 'no_data'
         WHEN last_page IS NOT NULL AND (last_observed IS NULL OR last_observed < last_page)
             THEN 'pages_waiting'
         ELSE 'loaded' END AS status
FROM tickers
