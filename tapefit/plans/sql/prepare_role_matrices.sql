WITH cells AS {{role_cells}}
SELECT ticker, side, column_name, obs_date, coalesce(cell, 0) AS cell_value
FROM {{kept_role_columns}} AS kept
JOIN (SELECT DISTINCT ticker, file_month, side, obs_date FROM cells) AS days
    USING (ticker, file_month, side)
LEFT JOIN cells USING (ticker, file_month, side, column_name, obs_date)
WHERE file_month = '202108'
