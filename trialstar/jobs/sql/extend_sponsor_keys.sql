WITH sponsors AS (
    SELECT
        lead_sponsor_class,
        sponsor_name,
        count(*) = count(update_id) AS is_new,
        if(is_new, min(landed_at), NULL) AS arrival
    FROM (FROM {{parsed_updates}} UNION ALL BY NAME FROM {{parsed_trials}})
    WHERE lead_sponsor_class <> ''
    GROUP BY lead_sponsor_class, sponsor_name
)
SELECT rank() OVER (ORDER BY is_new, arrival, lead_sponsor_class, sponsor_name) AS sponsor_id, * EXCLUDE (arrival)
FROM sponsors
