SELECT ticker_date,
    (row_number() OVER (
        PARTITION BY ticker_date
        ORDER BY r2_value DESC, abs(coefficient_value) DESC NULLS LAST, row_id))::INT AS board_rank,
    row_id, ticker, target_field, r2_value, coefficient_field, coefficient_value
FROM {{upsert_result_files}} SEMI JOIN watchlists USING (ticker)
WHERE r2_value > 0 AND r2_value < 1
QUALIFY board_rank <= 100
