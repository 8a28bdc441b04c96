SELECT 'phase' AS section_name, * RENAME (phase_label AS group_label) FROM {{rates_by_phase}}
UNION ALL SELECT 'sponsor', * FROM {{rates_by_sponsor_class}}
UNION ALL SELECT 'intervention', * FROM {{rates_by_intervention_type}}
UNION ALL SELECT 'enrollment', * FROM {{rates_by_enrollment_band}}
UNION ALL SELECT 'condition', * FROM {{top_conditions}}
UNION ALL SELECT 'country', * FROM {{top_countries}}
