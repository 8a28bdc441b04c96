SELECT
    country_name,
    overall_status,
    count(*) AS n_trials,
    (sum(count(*)) OVER (PARTITION BY country_name))::BIGINT AS country_total,
    (2000 * n_trials + country_total) // (2 * country_total) / 10 AS share_pct
FROM (SELECT *, unnest(country_entries) AS country_name FROM {{parsed_trials}})
WHERE nct_id IS NOT NULL AND overall_status IS NOT NULL
GROUP BY country_name, overall_status
