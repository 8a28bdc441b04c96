SELECT
    *,
    if(
        section_name IN ('phase', 'enrollment'),
        sort_order,
        rank() OVER (PARTITION BY section_name ORDER BY c_pct, group_label)
    ) AS chart_order
FROM {{report_sections}}
