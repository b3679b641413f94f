-- Sets grow one input at a time, each carrying the baskets that contain it.
WITH RECURSIVE items AS (
    SELECT column_name, dense_rank() OVER (ORDER BY ticker, file_month) AS basket
    FROM {{kept_role_columns}} WHERE side = 'input'
), singles AS (
    SELECT column_name, list(basket) AS baskets, (SELECT max(basket) FROM items) AS n_baskets
    FROM items GROUP BY column_name
), frequent AS (
    SELECT [column_name] AS names, baskets, n_baskets FROM singles
    WHERE 2 * len(baskets) >= n_baskets
    UNION ALL
    SELECT list_append(names, column_name), list_intersect(frequent.baskets, singles.baskets) AS shared,
        frequent.n_baskets
    FROM frequent JOIN singles ON column_name > names[-1]
    WHERE 2 * len(shared) >= frequent.n_baskets
)
SELECT array_to_string(names, '|') AS input_set, len(names)::INT AS set_size,
    len(baskets) AS support, n_baskets,
    NOT EXISTS (
        SELECT 1 FROM frequent AS larger
        WHERE len(larger.names) = len(frequent.names) + 1
            AND list_has_all(larger.names, frequent.names)
    ) AS is_maximal
FROM frequent
