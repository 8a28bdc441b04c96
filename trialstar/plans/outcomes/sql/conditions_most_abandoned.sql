SELECT
    label AS condition_name,
    total,
    abandoned,
    a_pct,
    (2000 * abandoned + sum(abandoned) OVER ()) // nullif(2 * sum(abandoned) OVER (), 0) / 10
        AS abandoned_share_pct,
    rank() OVER (ORDER BY abandoned DESC, label) AS sort_order
FROM {{rates_by_large_condition}}
