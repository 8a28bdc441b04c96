SELECT
    rank() OVER (ORDER BY overall_status NULLS LAST) AS status_id,
    overall_status AS status_code,
    coalesce(MAP {
        'COMPLETED': 'Completed',
        'TERMINATED': 'Terminated',
        'WITHDRAWN': 'Withdrawn',
        'SUSPENDED': 'Suspended',
        'RECRUITING': 'Recruiting',
        'ACTIVE_NOT_RECRUITING': 'Active, not recruiting',
        'NOT_YET_RECRUITING': 'Not yet recruiting',
        'ENROLLING_BY_INVITATION': 'Enrolling by invitation',
        'UNKNOWN': 'Unknown'
    }[overall_status], overall_status) AS status_label,
    is_completed IS TRUE AS is_completed,
    is_abandoned IS TRUE AS is_abandoned,
    (is_completed OR is_abandoned) IS TRUE AS is_concluded
FROM (SELECT DISTINCT overall_status, is_completed, is_abandoned FROM {{parsed_trials}})
