-- The kept role columns of the ticker-months that keep one on each side.
WITH cells AS {{role_cells}}, months AS (
    SELECT ticker, file_month, count(DISTINCT obs_date) FILTER (side = 'input') AS n_days
    FROM cells GROUP BY ALL
), kept AS (
    SELECT ticker, file_month, side, column_name
    FROM cells JOIN months USING (ticker, file_month)
    GROUP BY ALL
    HAVING count(cell) >= greatest(1, floor(0.7::DOUBLE * max(n_days)))
)
SELECT * FROM kept QUALIFY count(DISTINCT side) OVER (PARTITION BY ticker, file_month) = 2
