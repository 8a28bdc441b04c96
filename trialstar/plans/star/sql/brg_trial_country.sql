SELECT nct_id, dense_rank() OVER (ORDER BY entry) AS country_id, entry AS country_name
FROM (SELECT nct_id, unnest(country_entries) AS entry FROM {{parsed_trials}})
