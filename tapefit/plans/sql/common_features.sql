WITH kept AS (SELECT * FROM {{kept_role_columns}} WHERE file_month = '202108')
SELECT side, column_name, count(*) AS n_tickers
FROM kept
GROUP BY ALL
HAVING n_tickers = (SELECT count(DISTINCT ticker) FROM kept)
