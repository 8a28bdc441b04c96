SELECT nct_id, dense_rank() OVER (ORDER BY entry) AS intervention_type_id, entry AS intervention_name
FROM (SELECT nct_id, unnest(intervention_entries) AS entry FROM {{parsed_trials}})
