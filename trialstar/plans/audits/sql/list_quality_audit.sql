WITH names AS (
    SELECT
        unnest(['phases', 'conditions', 'keywords', 'countries', 'intervention_types']) AS column_name,
        unnest(range(5)) AS place
), lists AS (
    SELECT
        unnest(range(5)) AS place,
        coalesce(unnest([phases, conditions, keywords, countries, intervention_types]), '') AS text,
        unnest(elements) AS written
    FROM {{parsed_trials}}
), examined AS (
    SELECT
        *,
        [e FOR e IN written IF regexp_matches(e, '\P{Zs}')] AS filled,
        [regexp_replace(e, '^\p{Zs}+|\p{Zs}+$', '', 'g') FOR e IN filled] AS trimmed
    FROM lists
)
SELECT
    column_name,
    count(*) FILTER (text = '') AS missing_lists,
    count(*) FILTER (text <> '' AND written IS NULL) AS malformed_lists,
    coalesce(sum(len(written)), 0)::BIGINT AS n_elements,
    coalesce(sum(len(written) - len(filled)), 0)::BIGINT AS blank_elements,
    coalesce(sum(len([e FOR e IN filled IF regexp_matches(e, '^\p{Zs}|\p{Zs}$')])), 0)::BIGINT
        AS padded_elements,
    count(*) FILTER (list_unique(trimmed) < len(trimmed)) AS lists_with_repeats,
    coalesce(max(len(written)), 0) AS max_elements
FROM names
LEFT JOIN examined USING (place)
GROUP BY column_name
