WITH members AS (SELECT *, year(start_day)::INT AS label FROM {{parsed_trials}})
SELECT
    * RENAME (label AS start_year),
    (2001 * completed + abandoned) // nullif(2 * (completed + abandoned), 0) / 10 AS c_concluded_pct,
    (2001 * abandoned + completed) // nullif(2 * (completed + abandoned), 0) / 10 AS a_concluded_pct
FROM {{rates_by_label}}
