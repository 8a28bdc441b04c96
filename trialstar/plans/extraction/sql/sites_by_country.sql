WITH sites AS (
    SELECT
        nct_id,
        regexp_replace(
            unnest(study ->> '$.contactsLocationsModule.locations[*].country'), '^\p{Zs}+|\p{Zs}+$', '', 'g'
        ) AS country_name
    FROM {{page_studies}}
    WHERE nct_id IS NOT NULL AND age = 1
), hosts AS (
    SELECT country_name, count(*) AS n, count(*) OVER (PARTITION BY nct_id) AS n_countries
    FROM sites
    WHERE country_name <> ''
    GROUP BY nct_id, country_name
)
SELECT
    country_name,
    sum(n)::BIGINT AS n_sites,
    count(*) AS n_trials,
    count(*) FILTER (n_countries > 1) AS n_multinational,
    max(n) AS max_sites
FROM hosts
GROUP BY country_name
