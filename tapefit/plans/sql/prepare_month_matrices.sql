SELECT ticker, target_name, obs_date,
    list(input_name ORDER BY line_no) AS input_names,
    list(coalesce(x, 0) ORDER BY line_no) AS input_values,
    regexp_replace(target_name, '_Max$', '') AS target_field,
    coalesce(max(y), 0) AS y
FROM {{aligned_cells}}
WHERE scope = '202109' AND target_kept
GROUP BY ticker, target_name, obs_date
