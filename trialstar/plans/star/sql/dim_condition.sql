SELECT rank() OVER (ORDER BY condition_name_normalized, condition_name_raw) AS condition_id, *
FROM {{int_condition_normalized}}
