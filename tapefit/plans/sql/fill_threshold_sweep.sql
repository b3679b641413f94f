WITH swept AS (
    SELECT *, n_filled >= greatest(1, floor(threshold_percent::DOUBLE / 100 * n_input_days)) AS kept
    FROM (SELECT *, unnest(range(10, 100, 10))::INT AS threshold_percent FROM {{column_fill_profile}})
), models AS (
    SELECT ticker, target_name, threshold_percent,
        count(*) FILTER (kept AND side = 'input') AS n_inputs,
        bool_or(kept AND side = 'target') AS has_target
    FROM swept GROUP BY ALL
)
SELECT target_name, threshold_percent, count(*) AS n_models, sum(n_inputs)::BIGINT AS inputs_kept,
    count(*) FILTER (has_target) AS targets_kept,
    count(*) FILTER (has_target AND n_inputs > 0) AS usable_models
FROM models GROUP BY ALL
