WITH keys AS (
    SELECT
        condition_name_raw,
        min(condition_name_normalized) AS condition_name_normalized,
        count(*) AS map_rows,
        count(DISTINCT condition_name_normalized) AS n_targets
    FROM condition_map
    WHERE condition_name_raw IS NOT NULL
    GROUP BY condition_name_raw
)
SELECT
    k.*,
    regexp_matches(k.condition_name_raw, '^\p{Zs}|\p{Zs}$') AS is_padded,
    (n.condition_name_normalized <> n.condition_name_raw) IS TRUE AS is_chained
FROM keys AS k
LEFT JOIN keys AS n ON n.condition_name_raw = k.condition_name_normalized
