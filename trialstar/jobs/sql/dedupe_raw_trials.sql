WITH versions AS (
    SELECT *, count(*) AS copies FROM raw_trials WHERE nct_id IS NOT NULL GROUP BY ALL
), counted AS (
    SELECT
        *,
        (sum(copies) OVER (PARTITION BY nct_id))::BIGINT AS n_copies,
        count(*) OVER (PARTITION BY nct_id) AS n_versions
    FROM versions
)
SELECT DISTINCT ON (nct_id) * EXCLUDE (copies)
FROM counted
ORDER BY copies DESC, COLUMNS(*) DESC NULLS LAST
