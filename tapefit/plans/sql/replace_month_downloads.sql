SELECT line.*
FROM {{load_observations}} AS line
JOIN (SELECT ticker, file_month, max(saved_at) AS saved_at FROM observations GROUP BY ALL)
    USING (ticker, file_month, saved_at)
