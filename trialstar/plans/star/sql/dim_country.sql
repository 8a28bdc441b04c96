SELECT DISTINCT country_id, country_name FROM {{brg_trial_country}}
