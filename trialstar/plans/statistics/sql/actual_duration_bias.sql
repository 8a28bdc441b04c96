SELECT
    year(start_day)::INT AS start_year,
    count(end_day) AS mart_rows,
    mean(end_day - start_day) AS mart_avg_days,
    count(any_end) FILTER (start_date_type = 'ACTUAL' AND completion_date_type = 'ACTUAL') AS actual_rows,
    mean(any_end - start_day) FILTER (start_date_type = 'ACTUAL' AND completion_date_type = 'ACTUAL')
        AS actual_avg_days,
    count(*) FILTER (year(any_end) > 2024) AS cut_off_rows
FROM {{parsed_trials}}
WHERE is_completed AND start_day IS NOT NULL
GROUP BY start_year
