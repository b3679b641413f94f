-- Every raw observation line once, with its day and numbers; null where they are faulty.
SELECT * EXCLUDE (numbers), numbers[1] AS alert_number, numbers[2] AS value1, numbers[3] AS value2
FROM (
    SELECT *,
        CASE WHEN regexp_matches(ticker_date, '[0-9]{8}$') AND right(ticker_date, 8) >= '0001'
             THEN try_strptime(right(ticker_date, 8), '%Y%m%d')::DATE END AS obs_date,
        list_transform([alert_value, filter_value1, filter_value2], lambda text:
            CASE WHEN regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                  AND isfinite(try_cast(text AS DOUBLE))
                 THEN try_cast(text AS DOUBLE) END) AS numbers
    FROM (SELECT DISTINCT * FROM observations)
)
