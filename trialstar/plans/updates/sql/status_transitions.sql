SELECT
    previous_status AS from_status,
    overall_status AS to_status,
    count(*) AS n_moves,
    count(DISTINCT nct_id) AS n_trials,
    (2000 * n_moves + sum(n_moves) OVER exits) // (2 * sum(n_moves) OVER exits) / 10 AS share_pct
FROM {{status_history}}
WHERE period_no > 1
GROUP BY previous_status, overall_status
WINDOW exits AS (PARTITION BY previous_status)
