SELECT
    lead_sponsor_class,
    sponsor_name AS variant,
    first(sponsor_name) OVER alike AS canonical,
    match_key,
    uses AS variant_uses,
    first(uses) OVER alike AS canonical_uses
FROM (
    SELECT
        lead_sponsor_class,
        sponsor_name,
        regexp_replace(lower(sponsor_name), '[^\pL\pN]', '', 'g') AS match_key,
        count(*) AS uses
    FROM {{parsed_trials}}
    GROUP BY lead_sponsor_class, sponsor_name
)
WHERE match_key <> '' AND lead_sponsor_class <> ''
WINDOW alike AS (PARTITION BY lead_sponsor_class, match_key ORDER BY uses DESC, sponsor_name)
QUALIFY rank() OVER alike > 1
