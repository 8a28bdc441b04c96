WITH accepted AS (
    SELECT p.condition_name_raw AS spelling, coalesce(t.target, p.condition_name_normalized) AS new_name
    FROM {{suggest_condition_mapping}} AS p
    LEFT JOIN {{chosen_targets}} AS t ON t.spelling = p.condition_name_normalized
    ANTI JOIN (
        SELECT unnest([condition_name_raw, condition_name_normalized]) AS name
        FROM condition_map
        WHERE condition_name_normalized IS NOT NULL
    ) AS curated ON curated.name = p.condition_name_raw
), sides AS (
    SELECT
        unnest([condition_name, coalesce(new_name, condition_name)]) AS name,
        unnest([false, true]) AS is_after,
        is_completed,
        is_abandoned
    FROM {{condition_mentions}}
    LEFT JOIN accepted USING (spelling)
    WHERE nct_id IS NOT NULL AND overall_status IS NOT NULL
)
SELECT
    name AS condition_name,
    count(*) FILTER (NOT is_after) AS total_before,
    count(*) FILTER (NOT is_after AND is_completed) AS completed_before,
    count(*) FILTER (NOT is_after AND is_abandoned) AS abandoned_before,
    count(*) FILTER (is_after) AS total_after,
    count(*) FILTER (is_after AND is_completed) AS completed_after,
    count(*) FILTER (is_after AND is_abandoned) AS abandoned_after
FROM sides
GROUP BY name
