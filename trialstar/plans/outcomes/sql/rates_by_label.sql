-- Outcome counts and rates of the rows of `members` by `label`. Halves are rounded in integers.
SELECT
    label,
    count(*) AS total,
    count(*) FILTER (is_completed) AS completed,
    count(*) FILTER (is_abandoned) AS abandoned,
    (2000 * completed + total) // (2 * total) / 10 AS c_pct,
    (2000 * abandoned + total) // (2 * total) / 10 AS a_pct
FROM members
WHERE overall_status IS NOT NULL AND label IS NOT NULL
GROUP BY label
