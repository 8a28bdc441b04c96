WITH judged AS (
    SELECT
        *,
        list_has_any(phase_entries, ['PHASE2', 'PHASE3', 'PHASE4']) AS is_later_phase,
        start_day IS NOT NULL AND (is_later_phase OR 'PHASE1' IN phase_entries) AS is_strict
    FROM {{parsed_trials}}
)
SELECT
    coalesce(nullif(lead_sponsor_class, ''), '(none)') AS sponsor_class,
    count(*) FILTER (is_strict) AS strict_total,
    count(*) AS loose_total,
    loose_total - strict_total AS leaked,
    count(*) FILTER (is_strict AND is_completed) / nullif(strict_total, 0) AS strict_rate,
    count(*) FILTER (is_completed) / loose_total AS loose_rate
FROM judged
WHERE is_strict OR is_later_phase
GROUP BY sponsor_class
