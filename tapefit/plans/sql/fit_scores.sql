-- Each current fit once, with its score.
SELECT DISTINCT ticker, ticker_date, target_field, fit_method, r2_value FROM {{upsert_result_files}}
