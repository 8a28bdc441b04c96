-- One row per record and condition entry.
SELECT t.*, coalesce(m.target, t.spelling) AS condition_name
FROM (SELECT *, unnest(condition_entries) AS spelling FROM {{parsed_trials}}) AS t
LEFT JOIN {{chosen_targets}} AS m USING (spelling)
