WITH members AS (
    SELECT
        unnest(if(is_completed OR is_abandoned, ['all', 'concluded'], ['all'])) AS population,
        enrollment_count AS x,
        is_completed::INT AS y
    FROM {{parsed_trials}}
    WHERE overall_status IS NOT NULL AND enrollment_count IS NOT NULL
), ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY population ORDER BY x)
            + (count(*) OVER (PARTITION BY population, x) - 1) / 2 AS mean_rank
    FROM members
)
SELECT
    population,
    count(x) AS n_rows,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(mean_rank, y) END AS spearman
FROM (VALUES ('all'), ('concluded')) AS t(population)
LEFT JOIN ranked USING (population)
GROUP BY population
