-- The distinct pairs of the field catalog.
SELECT target_name, regexp_replace(target_name, '_Max$', '') AS target_field, input_name,
    min(line_no) AS line_no
FROM field_catalog
WHERE target_name IS NOT NULL AND input_name IS NOT NULL
GROUP BY ALL
