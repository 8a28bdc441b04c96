SELECT nct_id, dense_rank() OVER (ORDER BY entry) AS phase_id, entry AS phase_code
FROM (SELECT nct_id, unnest(phase_entries) AS entry FROM {{parsed_trials}})
