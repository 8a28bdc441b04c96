SELECT
    status_label,
    count(*) AS n_trials,
    rank() OVER (ORDER BY count(*) DESC, status_label) AS sort_order
FROM raw_trials
JOIN {{dim_status}} ON overall_status = status_code
GROUP BY status_label
