SELECT kind, field_name, count(*) AS n_records,
    count(coalesce(alert_value, value1, value2)) AS n_numeric,
    count(DISTINCT ticker) AS n_tickers,
    min(page_date) AS first_date,
    max(page_date) AS last_date,
    kind = 'filter' OR field_name IN (SELECT alert FROM alert_names WHERE alert IS NOT NULL)
        AS collected,
    field_name IN (SELECT unnest([input_name, target_field]) FROM {{catalog_pairs}}) AS in_catalog
FROM {{extract_page_records}}
GROUP BY kind, field_name
