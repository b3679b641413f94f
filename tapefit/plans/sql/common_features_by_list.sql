WITH kept AS (
    SELECT DISTINCT *, true AS is_kept FROM {{kept_role_columns}} JOIN watchlists USING (ticker)
)
SELECT list_name, file_month, side, column_name, count(*) AS n_tickers, count(is_kept) AS n_kept,
    count(*) = count(is_kept) AS is_common, min(ticker) FILTER (is_kept IS NULL) AS first_blocker
FROM (SELECT DISTINCT list_name, file_month, ticker FROM kept) AS members
JOIN (SELECT DISTINCT list_name, file_month, side, column_name FROM kept) AS columns
    USING (list_name, file_month)
LEFT JOIN kept USING (list_name, file_month, ticker, side, column_name)
GROUP BY ALL
