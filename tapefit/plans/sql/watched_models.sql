-- Every watched ticker with every target of the catalog.
SELECT ticker, target_name, regexp_replace(target_name, '_Max$', '') AS target_field
FROM (
    SELECT ticker, unnest((SELECT list(DISTINCT target_name) FROM {{catalog_pairs}})) AS target_name
    FROM (SELECT DISTINCT ticker FROM watchlists WHERE ticker IS NOT NULL)
)
