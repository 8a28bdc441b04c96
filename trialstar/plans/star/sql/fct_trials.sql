SELECT
    nct_id, brief_title, official_title, overall_status,
    if(overall_status IS NULL, NULL, dense_rank() OVER (ORDER BY overall_status NULLS LAST)) AS status_id,
    is_completed, is_abandoned, is_completed OR is_abandoned AS is_concluded,
    start_day AS start_date, start_day AS date_id_start,
    primary_day AS primary_completion_date, primary_day AS date_id_primary_completion,
    end_day AS completion_date, end_day AS date_id_completion,
    study_first_posted_date,
    if(year(study_first_posted_date) BETWEEN 2010 AND 2026, study_first_posted_date, NULL) AS date_id_first_posted,
    study_type, enrollment_count, enrollment_type, lead_sponsor_class,
    if(
        lead_sponsor_class <> '',
        dense_rank() OVER (ORDER BY nullif(lead_sponsor_class, '') NULLS LAST, sponsor_name),
        NULL
    ) AS sponsor_id,
    lead_sponsor_name, is_fda_regulated_drug, is_fda_regulated_device, locations_count,
    end_day - start_day AS duration_days,
    end_day - primary_day AS reporting_lag_days,
    brief_summary, disposition_events
FROM {{parsed_trials}}
