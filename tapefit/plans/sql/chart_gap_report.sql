SELECT ticker, target_name,
    CASE WHEN NOT has_results THEN 'no_result_file'
         WHEN count(row_id) = 0 THEN 'no_prediction_file'
         WHEN count(obs_date) = 0 THEN 'no_valid_dates'
         WHEN score IS NULL THEN 'no_score' END AS reason
FROM {{wanted_charts}} AS charts LEFT JOIN {{prediction_points}} AS points USING (ticker, file_name)
GROUP BY ticker, target_name, has_results, score
HAVING reason IS NOT NULL
