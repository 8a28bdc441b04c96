WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS record FROM {{parsed_trials}} WHERE overall_status IS NOT NULL
), members AS (
    SELECT
        record,
        is_completed,
        is_abandoned,
        coalesce(year(start_day)::VARCHAR, '(none)') AS y,
        coalesce(nullif(lead_sponsor_class, ''), '(none)') AS s,
        coalesce(band, '(none)') AS b,
        unnest(if(len(list_values['phases']) = 0, ['(none)'], list_values['phases'])) AS p
    FROM numbered
)
SELECT
    grouping(y, s, b, p)::INT AS rolled_up,
    coalesce(y, '(all)') AS start_year,
    coalesce(s, '(all)') AS sponsor_class,
    coalesce(b, '(all)') AS band,
    coalesce(p, '(all)') AS phase_code,
    count(DISTINCT record) AS total,
    count(DISTINCT record) FILTER (is_completed) AS completed,
    count(DISTINCT record) FILTER (is_abandoned) AS abandoned
FROM members
GROUP BY CUBE (y, s, b, p)
HAVING total > 0
