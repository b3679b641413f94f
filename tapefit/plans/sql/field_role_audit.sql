WITH declared AS (
    SELECT alert_filter_name AS field_name, list(input_target) AS roles
    FROM field_roles WHERE alert_filter_name IS NOT NULL GROUP BY ALL
), observed AS (
    SELECT field_name, count(*) AS seen_rows, count(DISTINCT ticker) AS seen_tickers
    FROM {{load_observations}} GROUP BY ALL
)
SELECT field_name,
    CASE WHEN list_contains(roles, 'Input') THEN 'input'
         WHEN list_contains(roles, 'Target') THEN 'target'
         WHEN roles IS NOT NULL THEN 'invalid'
         ELSE 'unknown' END AS field_role,
    coalesce(len(roles), 0) AS n_lines,
    coalesce(seen_rows, 0) AS n_rows,
    coalesce(seen_tickers, 0) AS n_tickers
FROM declared FULL JOIN observed USING (field_name)
