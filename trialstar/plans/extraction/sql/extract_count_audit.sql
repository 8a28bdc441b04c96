WITH runs AS (
    SELECT
        run_id,
        count(*) AS fetches,
        count(*) - count(page) AS unreadable,
        any_value(try_cast(page ->> 'totalCount' AS BIGINT) ORDER BY fetched_at, fetch_id) AS expected_count,
        bool_or(page IS NOT NULL AND next_token IS NULL) AS reached_end
    FROM {{parsed_pages}}
    GROUP BY run_id
)
SELECT
    run_id,
    fetches,
    unreadable,
    expected_count,
    count(place) AS rows_saved,
    count(place) - count(nct_id) AS missing_ids,
    count(DISTINCT nct_id) AS distinct_trials,
    reached_end,
    (expected_count = rows_saved AND expected_count = distinct_trials) IS TRUE AS is_match
FROM runs
LEFT JOIN {{page_studies}} USING (run_id)
GROUP BY run_id, fetches, unreadable, expected_count, reached_end
