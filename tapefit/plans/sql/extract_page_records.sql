-- SQL has no table of HTML entities; this knows those that the scanner writes.
WITH page_rows AS (
    SELECT fetch_id, ticker, page_date,
        list_filter(
            list_transform(
                regexp_extract_all(
                    regexp_replace(html, '(?s)<!--.*?(-->|$)', '', 'g'),
                    '(?is)<tr(?:\s[^>]*)?>(.*?)</tr>', 1),
                lambda markup: regexp_extract_all(
                    markup, '(?is)<t[dh](?:\s[^>]*)?/>|<t[dh](?:\s[^>]*)?>.*?</t[dh]>')),
            lambda cells: len(cells) >= 4) AS records
    FROM (SELECT DISTINCT * FROM scanner_pages WHERE http_status = 200)
), records AS (
    SELECT fetch_id, ticker, page_date, unnest(records) AS cells,
        generate_subscripts(records, 1)::INT AS record_no
    FROM page_rows
), shown AS (
    SELECT *, len(cells) = 4 AS is_alert,
        list_transform(cells, lambda cell:
            regexp_replace(cell, '<[^>]*>', '', 'g').replace('&nbsp;', chr(160))
                .replace('&#37;', '%').replace('&gt;', '>').replace('&lt;', '<')
                .replace('&quot;', '"').replace('&amp;', '&')) AS texts
    FROM records
), parsed AS (
    SELECT *, list_transform(list_transform(texts, lambda text: replace(text, ',', '')), lambda text:
        CASE WHEN regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
              AND isfinite(try_cast(text AS DOUBLE))
             THEN try_cast(text AS DOUBLE) END) AS numbers
    FROM shown
)
SELECT fetch_id, record_no, ticker, page_date,
    if(is_alert, 'alert', 'filter') AS kind,
    if(is_alert, texts[3], texts[1]) AS field_name,
    if(is_alert, numbers[1], NULL) AS alert_value,
    if(is_alert, NULL, numbers[3]) AS value1,
    if(is_alert OR regexp_matches(cells[4], '(?is).<[^>]*\shref\b'), NULL, numbers[4]) AS value2
FROM parsed
