-- Every version of every study. `age` is 1 for the newest version of a trial.
WITH studies AS (
    SELECT
        fetch_id,
        run_id,
        fetched_at,
        unnest(listed) -> 'protocolSection' AS study,
        generate_subscripts(listed, 1) AS place
    FROM (SELECT *, json_extract(page, '$.studies[*]') AS listed FROM {{parsed_pages}})
)
SELECT
    *,
    nullif(study ->> '$.identificationModule.nctId', '') AS nct_id,
    rank() OVER (PARTITION BY nct_id ORDER BY fetched_at DESC, fetch_id DESC, place DESC) AS age
FROM studies
