WITH found AS (
    SELECT nct_id, any_value(nullif(study ->> '$.designModule.designInfo.primaryPurpose', '') ORDER BY age) AS purpose
    FROM {{page_studies}}
    GROUP BY nct_id
), members AS (
    SELECT *, coalesce(nullif(primary_purpose, ''), purpose, '(none)') AS label
    FROM {{parsed_trials}}
    LEFT JOIN found USING (nct_id)
)
SELECT * RENAME (label AS primary_purpose) FROM {{rates_by_label}}
