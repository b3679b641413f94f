WITH days AS (
    SELECT ticker, target_name,
        (count(*) FILTER (has_input))::INT AS input_days,
        (count(*) FILTER (has_target))::INT AS target_days,
        (count(*) FILTER (has_input AND has_target))::INT AS aligned_days
    FROM {{model_days}} WHERE scope = 'history' GROUP BY ALL
), columns AS (
    SELECT ticker, target_name,
        (count(*) FILTER (side = 'input'))::INT AS inputs_declared,
        (count(*) FILTER (side = 'input' AND kept))::INT AS inputs_kept,
        bool_or(side = 'target' AND kept) AS target_kept
    FROM {{model_columns}} WHERE scope = 'history' GROUP BY ALL
), gaps AS (
    SELECT ticker, target_name, count(*) AS n_gaps
    FROM {{aligned_cells}} WHERE scope = 'history' AND x IS NULL GROUP BY ALL
)
SELECT * EXCLUDE (n_gaps), coalesce(n_gaps, 0) AS zero_filled
FROM days JOIN columns USING (ticker, target_name) LEFT JOIN gaps USING (ticker, target_name)
