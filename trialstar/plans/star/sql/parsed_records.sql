-- The rows of `records` with their dates parsed and their lists taken apart.
-- Elements are as written, entries as the dimensions know them, values distinct and non-blank.
WITH split AS (
    SELECT
        *,
        [
            CASE
                WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d') THEN try_cast(text AS DATE)
                WHEN regexp_full_match(text, '\d{4}-\d\d') THEN try_cast(text || '-01' AS DATE)
            END
            FOR text IN [start_date, primary_completion_date, completion_date]
        ] AS days,
        [string_split(nullif(text, ''), '|') FOR text IN [phases, conditions, keywords]]
        || [
            CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\[')
                THEN json_extract_string(text, '$[*]')
            END
            FOR text IN [countries, intervention_types]
        ] AS elements
    FROM records
), cleaned AS (
    SELECT
        *,
        [if(year(day) BETWEEN 2010 AND 2024, day, NULL) FOR day IN days] AS window_days,
        [
            [regexp_replace(e, '^\p{Zs}+|\p{Zs}+$', '', 'g') FOR e IN coalesce(list, []) IF e <> '']
            FOR list IN elements
        ] AS entries
    FROM split
)
SELECT
    * EXCLUDE (days, window_days, entries),
    overall_status = 'COMPLETED' AS is_completed,
    overall_status IN ('TERMINATED', 'WITHDRAWN', 'SUSPENDED') AS is_abandoned,
    coalesce(lead_sponsor_name, 'Unknown') AS sponsor_name,
    days[1] AS any_start,
    days[2] AS any_primary_end,
    days[3] AS any_end,
    window_days[1] AS start_day,
    window_days[2] AS primary_day,
    window_days[3] AS end_day,
    CASE
        WHEN enrollment_count >= 1000 THEN '1000+'
        WHEN enrollment_count >= 500 THEN '500-999'
        WHEN enrollment_count >= 200 THEN '200-499'
        WHEN enrollment_count >= 100 THEN '100-199'
        WHEN enrollment_count >= 50 THEN '50-99'
        WHEN enrollment_count IS NOT NULL THEN '<50'
    END AS band,
    entries[1] AS phase_entries,
    [e FOR e IN entries[2] IF e <> ''] AS condition_entries,
    entries[4] AS country_entries,
    entries[5] AS intervention_entries,
    MAP(
        ['phases', 'conditions', 'countries', 'intervention_types'],
        [list_distinct([e FOR e IN entries[i] IF e <> '']) FOR i IN [1, 2, 4, 5]]
    ) AS list_values
FROM cleaned
