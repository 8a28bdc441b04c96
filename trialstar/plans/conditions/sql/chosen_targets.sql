SELECT condition_name_raw AS spelling, min(condition_name_normalized) AS target
FROM condition_map
GROUP BY spelling
HAVING spelling IS NOT NULL AND target IS NOT NULL
