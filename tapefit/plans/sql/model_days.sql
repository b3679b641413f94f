-- The days on which a model has a row, and of which sides.
SELECT scope, ticker, target_name, obs_date,
    bool_or(side = 'input') AS has_input,
    bool_or(side = 'target') AS has_target,
    max(cell) FILTER (side = 'target') AS y
FROM {{model_cells}}
GROUP BY ALL
