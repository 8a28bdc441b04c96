WITH members AS (SELECT *, band AS label FROM {{parsed_trials}})
SELECT
    * RENAME (label AS band),
    rank() OVER (ORDER BY try_cast(regexp_extract(label, '^\d+') AS INT) NULLS FIRST) AS sort_order
FROM {{rates_by_label}}
