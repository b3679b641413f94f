WITH lines AS (
    SELECT DISTINCT row_id, ticker, ticker_date, target_field, r2_value, coefficient_field,
        if(isfinite(coefficient_value), coefficient_value, NULL) AS coefficient_value
    FROM past_results SEMI JOIN watchlists USING (ticker)
    WHERE starts_with(file_name, ticker || '_InputToTarget_202108_regr_results')
        AND file_name LIKE '%.csv' AND NOT contains(lower(file_name), '_combined.csv')
        AND r2_value > 0 AND r2_value < 1
)
SELECT row_id,
    row_number() OVER (ORDER BY r2_value DESC, abs(coefficient_value) DESC NULLS LAST, row_id)
        AS board_rank,
    * EXCLUDE (row_id), abs(coefficient_value) AS coeff_abs
FROM lines
