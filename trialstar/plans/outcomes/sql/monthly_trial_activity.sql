WITH trials AS MATERIALIZED (
    FROM {{parsed_trials}}
)
SELECT
    year_month,
    month_name,
    (SELECT count(*) FROM trials WHERE left(any_start::VARCHAR, 7) = year_month) AS started,
    (SELECT count(*) FROM trials WHERE left(any_primary_end::VARCHAR, 7) = year_month) AS primary_ended,
    (SELECT count(*) FROM trials WHERE left(any_end::VARCHAR, 7) = year_month) AS ended,
    (SELECT count(*) FROM trials WHERE left(study_first_posted_date::VARCHAR, 7) = year_month) AS posted
FROM {{dim_date}}
WHERE day = 1
