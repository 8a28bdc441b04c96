SELECT
    rank() OVER (ORDER BY lead_sponsor_class, sponsor_name) AS sponsor_id,
    lead_sponsor_class,
    sponsor_name,
    coalesce(class_label, lead_sponsor_class) AS sponsor_class_label
FROM (SELECT DISTINCT lead_sponsor_class, sponsor_name FROM {{parsed_trials}})
LEFT JOIN {{sponsor_classes}} USING (lead_sponsor_class)
WHERE lead_sponsor_class <> ''
