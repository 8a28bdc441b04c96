-- Each update once. `age` is 1 for the newest update of a trial.
WITH records AS (
    SELECT *, rank() OVER (PARTITION BY nct_id ORDER BY extracted_at DESC, update_id DESC) AS age
    FROM (SELECT DISTINCT * FROM trial_updates)
)
FROM {{parsed_records}}
