WITH records AS (
    FROM {{parsed_updates}} UNION ALL BY NAME FROM {{parsed_trials}}
), marked AS MATERIALIZED (
    SELECT
        *,
        nct_id IS NOT NULL AND if(update_id IS NULL, rank() OVER by_age, row_number() OVER by_age) = 1 AS is_current
    FROM records
    WINDOW by_age AS (PARTITION BY nct_id ORDER BY extracted_at DESC NULLS LAST, update_id DESC)
), mentions AS (
    SELECT nct_id, is_current, landed_at, 'status' AS kind, NULL AS major, overall_status AS minor FROM marked
    UNION ALL
    SELECT nct_id, is_current, landed_at, 'sponsor', lead_sponsor_class, sponsor_name
    FROM marked
    WHERE lead_sponsor_class <> ''
    UNION ALL SELECT nct_id, is_current, landed_at, 'phase', NULL, unnest(phase_entries) FROM marked
    UNION ALL SELECT nct_id, is_current, landed_at, 'country', NULL, unnest(country_entries) FROM marked
    UNION ALL SELECT nct_id, is_current, landed_at, 'type', NULL, unnest(intervention_entries) FROM marked
    UNION ALL
    SELECT nct_id, is_current, landed_at, 'condition', coalesce(target, spelling), spelling
    FROM (SELECT *, unnest(condition_entries) AS spelling FROM marked)
    LEFT JOIN {{chosen_targets}} USING (spelling)
), numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY kind ORDER BY arrival, major, minor NULLS LAST) AS id
    FROM (
        SELECT *, min(coalesce(landed_at, '-infinity')) OVER (PARTITION BY kind, major, minor) AS arrival
        FROM mentions
    )
), lists AS (
    SELECT nct_id, map(list(kind), list(ids)) AS ids
    FROM (
        SELECT nct_id, kind, string_agg(id, ',' ORDER BY id) AS ids
        FROM numbered
        WHERE is_current AND minor IS NOT NULL
        GROUP BY nct_id, kind
    )
    GROUP BY nct_id
)
SELECT
    facts.*,
    coalesce(ids['status'], '') AS status_ids,
    coalesce(ids['sponsor'], '') AS sponsor_ids,
    coalesce(ids['phase'], '') AS phase_ids,
    coalesce(ids['condition'], '') AS condition_ids,
    coalesce(ids['country'], '') AS country_ids,
    coalesce(ids['type'], '') AS intervention_type_ids
FROM (
    SELECT
        nct_id,
        count(*) AS fact_rows,
        count(*) FILTER (is_completed) AS completed,
        count(*) FILTER (is_abandoned) AS abandoned
    FROM marked
    WHERE is_current
    GROUP BY nct_id
) AS facts
LEFT JOIN lists USING (nct_id)
