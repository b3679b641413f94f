SELECT ticker, target_name, obs_date, input_name, coalesce(x, 0) AS x, coalesce(y, 0) AS y
FROM {{aligned_cells}}
WHERE scope = 'history' AND target_kept
