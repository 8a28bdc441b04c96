WITH major AS (
    SELECT
        *,
        sum(total) OVER () AS shown,
        (SELECT count(nct_id || overall_status) FROM raw_trials) AS counted
    FROM {{rates_by_country}}
    WHERE total >= (SELECT least(10500, count(*) * 8 / 100) FROM raw_trials)
)
SELECT
    * EXCLUDE (shown, counted) RENAME (label AS country_name),
    (2000 * total + shown) // (2 * shown) / 10 AS share_of_shown,
    (2000 * total + counted) // (2 * counted) / 10 AS share_of_all
FROM major
