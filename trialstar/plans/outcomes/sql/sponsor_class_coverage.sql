SELECT
    count(*) AS total,
    count(class_label) AS classified,
    count(*) FILTER (lead_sponsor_class = 'UNKNOWN') AS unknown_class,
    count(*) FILTER (coalesce(lead_sponsor_class, '') = '') AS missing_class,
    total - classified - unknown_class - missing_class AS unlisted_class,
    (20000 * classified + total) // nullif(2 * total, 0) / 100 AS coverage_pct
FROM raw_trials
LEFT JOIN {{sponsor_classes}} USING (lead_sponsor_class)
