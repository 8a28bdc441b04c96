(WITH mart AS {{fct_trials}} SELECT 'fct_trials' AS table_name, * FROM {{control_figures}})
UNION ALL (WITH mart AS {{dim_date}} SELECT 'dim_date', * FROM {{control_figures}})
UNION ALL (WITH mart AS {{dim_status}} SELECT 'dim_status', * FROM {{control_figures}})
UNION ALL (WITH mart AS {{dim_phase}} SELECT 'dim_phase', * FROM {{control_figures}})
UNION ALL (WITH mart AS {{dim_sponsor}} SELECT 'dim_sponsor', * FROM {{control_figures}})
UNION ALL (WITH mart AS {{dim_condition}} SELECT 'dim_condition', * FROM {{control_figures}})
UNION ALL (WITH mart AS {{dim_country}} SELECT 'dim_country', * FROM {{control_figures}})
UNION ALL (WITH mart AS {{dim_intervention_type}} SELECT 'dim_intervention_type', * FROM {{control_figures}})
UNION ALL (WITH mart AS {{brg_trial_phase}} SELECT 'brg_trial_phase', * FROM {{control_figures}})
UNION ALL (WITH mart AS {{brg_trial_condition}} SELECT 'brg_trial_condition', * FROM {{control_figures}})
UNION ALL (WITH mart AS {{brg_trial_country}} SELECT 'brg_trial_country', * FROM {{control_figures}})
UNION ALL (WITH mart AS {{brg_trial_intervention}} SELECT 'brg_trial_intervention', * FROM {{control_figures}})
