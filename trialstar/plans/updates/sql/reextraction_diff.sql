WITH stored AS (
    SELECT nct_id, to_json(r) AS record FROM raw_trials AS r
), incoming AS (
    SELECT nct_id, update_id, to_json(u) AS update FROM {{newest_updates}} AS u
), cells AS (
    SELECT *, unnest(json_keys(record)) AS name, generate_subscripts(json_keys(record), 1) AS place
    FROM incoming
    JOIN stored USING (nct_id)
), compared AS (
    SELECT nct_id, name, place, bool_or((record ->> name) IS NOT DISTINCT FROM (update ->> name)) AS is_same
    FROM cells
    GROUP BY ALL
), changes AS (
    SELECT nct_id, coalesce(string_agg(name, ',' ORDER BY place) FILTER (NOT is_same), '') AS changed_columns
    FROM compared
    GROUP BY nct_id
)
SELECT
    nct_id,
    update_id,
    CASE WHEN changed_columns = '' THEN 'unchanged' WHEN changed_columns <> '' THEN 'changed' ELSE 'new' END
        AS verdict,
    changed_columns
FROM incoming
LEFT JOIN changes USING (nct_id)
