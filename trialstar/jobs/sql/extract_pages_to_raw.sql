SELECT * EXCLUDE (fetch_id, age) FROM {{flat_studies}}
