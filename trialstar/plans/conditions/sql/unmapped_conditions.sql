SELECT
    spelling AS condition_name_raw,
    n_trials,
    is_target,
    rank() OVER (ORDER BY is_target, n_trials DESC, spelling) AS queue_order
FROM (
    SELECT
        spelling,
        count(DISTINCT nct_id) AS n_trials,
        EXISTS (FROM condition_map WHERE condition_name_normalized = spelling) AS is_target
    FROM {{condition_mentions}}
    WHERE nct_id IS NOT NULL
    GROUP BY spelling
)
ANTI JOIN {{chosen_targets}} USING (spelling)
