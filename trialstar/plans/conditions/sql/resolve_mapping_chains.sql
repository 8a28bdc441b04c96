WITH RECURSIVE links AS (
    FROM {{chosen_targets}}
), walks AS (
    SELECT spelling AS origin, spelling AS name, [spelling] AS met FROM links
    UNION ALL
    SELECT origin, target, list_append(met, target)
    FROM walks
    JOIN links ON spelling = name
    WHERE NOT list_contains(met, target)
), ends AS (
    FROM walks ANTI JOIN links ON spelling = name AND target <> name
)
SELECT spelling AS condition_name_raw, name AS final_name, len(met) - 1 AS hops, name IS NULL AS is_cyclic
FROM links
LEFT JOIN ends ON origin = spelling
