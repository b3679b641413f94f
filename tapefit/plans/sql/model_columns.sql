-- Every declared column of the models that have any row, with the fill rule applied.
WITH cells AS {{model_cells}}, pairs AS {{catalog_pairs}}, declared AS (
    SELECT target_name, 'input' AS side, input_name AS column_name, line_no FROM pairs
    UNION
    SELECT target_name, 'target', target_field, 0 FROM pairs
), models AS (
    SELECT scope, ticker, target_name,
        (count(DISTINCT obs_date) FILTER (side = 'input'))::INT AS n_input_days
    FROM cells GROUP BY ALL
), fill AS (
    SELECT scope, ticker, target_name, side, column_name, count(cell) AS n FROM cells GROUP BY ALL
)
SELECT scope, ticker, target_name, side, column_name, line_no, n_input_days,
    coalesce(n, 0)::INT AS n_filled,
    greatest(1, n_input_days // 2) AS n_needed,
    n_filled >= n_needed AS kept
FROM models
JOIN declared USING (target_name)
LEFT JOIN fill USING (scope, ticker, target_name, side, column_name)
