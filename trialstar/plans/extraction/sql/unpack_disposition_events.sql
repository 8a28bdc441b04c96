WITH listed AS (
    SELECT
        *,
        CASE WHEN json_valid(disposition_events) THEN json_extract(disposition_events, '$[*]') END AS events
    FROM {{parsed_trials}}
)
SELECT
    nct_id,
    overall_status,
    event_no::INT AS event_no,
    nullif(event ->> 'disposition_type_code', '') AS type_code,
    nullif(event ->> 'disposition_description', '') AS description,
    try_cast(left(regexp_extract(event ->> 'disposition_date', '^\d{4}(-\d\d){1,2}$') || '-01', 10) AS DATE)
        AS event_date,
    event_date - any_start AS days_from_start
FROM (SELECT *, unnest(events) AS event, generate_subscripts(events, 1) AS event_no FROM listed)
