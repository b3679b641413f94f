SELECT ticker, target_name, coalesce(aligned_days, 0) AS n_days,
    CASE WHEN ticker NOT IN (SELECT ticker FROM {{load_observations}} WHERE file_month LIKE '202%')
             THEN 'no_data'
         WHEN coalesce(input_days, 0) = 0 THEN 'no_input_rows'
         WHEN target_days = 0 THEN 'no_target_rows'
         WHEN NOT target_kept THEN 'target_dropped'
         WHEN inputs_kept = 0 THEN 'inputs_dropped'
         WHEN aligned_days = 0 THEN 'no_common_days'
         WHEN aligned_days < 4 THEN 'no_test_rows'
         WHEN aligned_days < 7 THEN 'unscored'
         ELSE 'ok' END AS status
FROM {{watched_models}} AS models
LEFT JOIN {{matrix_shape_profile}} AS shapes USING (ticker, target_name)
