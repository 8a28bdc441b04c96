SELECT nct_id, dense_rank() OVER (ORDER BY condition_name, spelling) AS condition_id, condition_name
FROM {{condition_mentions}}
