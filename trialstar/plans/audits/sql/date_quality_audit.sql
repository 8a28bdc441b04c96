WITH texts AS (
    SELECT
        unnest(['start_date', 'primary_completion_date', 'completion_date']) AS column_name,
        unnest([start_date, primary_completion_date, completion_date]) AS text
    FROM raw_trials
)
SELECT
    column_name,
    CASE
        WHEN coalesce(text, '') = '' THEN 'missing'
        WHEN NOT regexp_full_match(text, '\d{4}(-\d\d){1,2}') THEN 'bad_shape'
        WHEN try_cast(left(text || '-01', 10) AS DATE) IS NULL THEN 'impossible'
        WHEN text < '2010' THEN 'too_early'
        WHEN text > '2025' THEN 'too_late'
        WHEN length(text) = 7 THEN 'month_only'
        ELSE 'full_date'
    END AS verdict,
    count(*) AS n_rows,
    min(text) AS min_text,
    max(text) AS max_text
FROM texts
GROUP BY column_name, verdict
