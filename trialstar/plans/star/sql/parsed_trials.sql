WITH records AS (FROM raw_trials)
FROM {{parsed_records}}
