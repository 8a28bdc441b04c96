WITH studies AS MATERIALIZED (
    FROM {{flat_studies}}
), raw_trials AS MATERIALIZED (
    WITH records AS (FROM studies WHERE nct_id IS NOT NULL AND age = 1)
    FROM records
    SEMI JOIN (
        FROM {{parsed_records}}
        WHERE start_day IS NOT NULL AND list_has_any(phase_entries, ['PHASE1', 'PHASE2', 'PHASE3', 'PHASE4'])
    ) USING (nct_id)
)
SELECT
    (SELECT count(*) FROM studies) AS studies_read,
    (SELECT count(*) FROM raw_trials) AS trials_loaded,
    (SELECT count(*) FROM {{dim_sponsor}}) AS n_sponsors,
    (SELECT count(*) FROM {{dim_condition}}) AS n_conditions,
    (SELECT count(*) FROM {{dim_country}}) AS n_countries,
    (
        SELECT coalesce(sum(len(phase_entries || condition_entries || country_entries || intervention_entries)), 0)
        FROM {{parsed_trials}}
    )::BIGINT AS bridge_rows,
    (SELECT count(*) FROM {{run_data_tests}} WHERE NOT passed) AS failed_tests,
    c_pct,
    a_pct
FROM {{kpi_global_rates}}
