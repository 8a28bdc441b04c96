SELECT nct_id, start_day AS start_date, phases, overall_status
FROM {{parsed_trials}}
WHERE start_day IS NOT NULL AND list_has_any(phase_entries, ['PHASE1', 'PHASE2', 'PHASE3', 'PHASE4'])
