SELECT
    count(overall_status) AS total,
    count(*) FILTER (is_completed) AS completed,
    count(*) FILTER (is_abandoned) AS abandoned,
    (2000 * completed + total) // nullif(2 * total, 0) / 10 AS c_pct,
    (2000 * abandoned + total) // nullif(2 * total, 0) / 10 AS a_pct,
    (2001 * completed + abandoned) // nullif(2 * (completed + abandoned), 0) / 10 AS c_concluded_pct,
    (2001 * abandoned + completed) // nullif(2 * (completed + abandoned), 0) / 10 AS a_concluded_pct
FROM {{parsed_trials}}
