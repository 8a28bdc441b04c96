SELECT
    'stg_trials' AS model_name, 'staging' AS layer, 'view' AS materialized, count(*) AS row_count, 28 AS column_count
FROM {{stg_trials}}
UNION ALL SELECT 'int_condition_normalized', 'intermediate', 'table', count(*), 2 FROM {{int_condition_normalized}}
UNION ALL
SELECT table_name, 'marts', 'table', row_count, len(string_split(column_names, ','))::INT FROM {{export_marts}}
