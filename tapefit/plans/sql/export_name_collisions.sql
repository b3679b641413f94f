WITH files AS (
    SELECT ticker, target_name,
        unnest(['input', 'target', 'predictions']) AS file_kind,
        unnest([target_name || '_Input_Var', target_name || '_Output_Var',
                regexp_replace(target_name, '_Max$', '') || 'PREDICTIONS']) AS ending
    FROM (SELECT DISTINCT ticker, target_name FROM {{prepare_target_matrices}})
)
SELECT ticker, target_name, file_kind,
    regexp_replace(ticker || ending, '[!-/:-@\[\]-`{-~]', '', 'g') || '.csv' AS file_name,
    (count(*) OVER (PARTITION BY ticker, file_name))::INT AS n_sharing
FROM files
QUALIFY n_sharing > 1
