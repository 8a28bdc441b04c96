WITH spellings AS (
    SELECT spelling, regexp_replace(lower(spelling), '[^\pL\pN]', '', 'g') AS match_key, count(*) AS uses
    FROM (SELECT unnest(condition_entries) AS spelling FROM {{parsed_trials}})
    GROUP BY spelling
)
SELECT
    spelling AS condition_name_raw,
    first(spelling) OVER alike AS condition_name_normalized,
    match_key,
    uses AS raw_uses,
    first(uses) OVER alike AS canonical_uses
FROM spellings
WHERE match_key <> ''
WINDOW alike AS (PARTITION BY match_key ORDER BY uses DESC, spelling)
QUALIFY rank() OVER alike > 1
