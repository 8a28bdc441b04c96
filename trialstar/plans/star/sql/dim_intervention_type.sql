SELECT DISTINCT intervention_type_id, intervention_name FROM {{brg_trial_intervention}}
