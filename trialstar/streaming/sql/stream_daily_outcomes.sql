SELECT
    extracted_at::DATE AS extract_day,
    count(*) AS n_updates,
    count(*) FILTER (is_completed) AS completed,
    count(*) FILTER (is_abandoned) AS abandoned,
    count(*) FILTER (landed_at > extracted_at + INTERVAL 1 HOUR) AS n_late,
    max(landed_at) AS last_landed_at
FROM {{parsed_updates}}
GROUP BY extract_day
