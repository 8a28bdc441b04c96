SELECT DISTINCT spelling AS condition_name_raw, condition_name AS condition_name_normalized
FROM {{condition_mentions}}
