-- The records of all pages, less the alerts that aren't on the allow-list.
SELECT * FROM {{extract_page_records}}
WHERE kind = 'filter' OR field_name IN (SELECT alert FROM alert_names)
