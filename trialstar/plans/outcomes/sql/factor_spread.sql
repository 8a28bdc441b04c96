SELECT
    section_name AS factor_name,
    count(*) AS n_groups,
    first(group_label ORDER BY c_pct, group_label) AS lowest_label,
    min(c_pct) AS lowest_pct,
    first(group_label ORDER BY c_pct DESC, group_label) AS highest_label,
    max(c_pct) AS highest_pct,
    round(highest_pct - lowest_pct, 1) AS spread,
    rank() OVER (ORDER BY spread DESC, section_name) AS sort_order
FROM {{report_sections}}
WHERE total >= (SELECT least(1000, count(*) / 100) FROM raw_trials)
GROUP BY section_name
