WITH texts AS (
    SELECT * REPLACE (
        MAP {true: 'True', false: 'False'}[is_fda_regulated_drug] AS is_fda_regulated_drug,
        MAP {true: 'True', false: 'False'}[is_fda_regulated_device] AS is_fda_regulated_device
    )
    FROM raw_trials
), fields AS (
    SELECT coalesce('"' || translate(replace(COLUMNS(*)::VARCHAR, '"', '""'), chr(10) || chr(13), ' ') || '"', '')
    FROM texts
)
SELECT concat_ws(',', *COLUMNS(*)) AS line_text FROM fields
