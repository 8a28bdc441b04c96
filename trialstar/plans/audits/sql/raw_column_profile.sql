WITH figures AS (
    SELECT {
        'n_rows': count(*),
        'n_null': count(*) - count(COLUMNS(*)),
        'n_empty': count(nullif(COLUMNS(*)::VARCHAR = '', false)),
        'n_distinct': count(DISTINCT COLUMNS(*)),
        'max_length': max(if(typeof(COLUMNS(*)) = 'VARCHAR', length(COLUMNS(*)::VARCHAR), NULL)),
        'all_null': count(COLUMNS(*)) = 0
    }
    FROM raw_trials
)
SELECT column_name, unnest(profile)
FROM (UNPIVOT figures ON COLUMNS(*) INTO NAME column_name VALUE profile)
