SELECT DISTINCT
    phase_id,
    phase_code,
    coalesce(MAP {
        'PHASE1': 'Phase I',
        'PHASE2': 'Phase II',
        'PHASE3': 'Phase III',
        'PHASE4': 'Phase IV',
        'EARLY_PHASE1': 'Early Phase I',
        'PHASE0': 'Early Phase I',
        'NA': 'Not Applicable'
    }[phase_code], phase_code) AS phase_label,
    regexp_full_match(phase_code, 'PHASE[1-4]') AS is_main_phase
FROM {{brg_trial_phase}}
