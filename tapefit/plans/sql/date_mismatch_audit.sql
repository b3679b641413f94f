SELECT ticker, target_name, obs_date, if(has_input, 'target', 'input') AS missing_side
FROM {{model_days}}
WHERE scope = 'history' AND has_input <> has_target
