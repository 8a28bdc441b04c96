WITH RECURSIVE pages AS (
    SELECT
        fetch_id,
        run_id,
        coalesce(page_token, '') AS token,
        next_token,
        count(*) OVER (PARTITION BY run_id, token) AS times_fetched
    FROM {{parsed_pages}}
    WHERE page IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY run_id, token ORDER BY fetched_at DESC, fetch_id DESC) = 1
), walks AS (
    SELECT fetch_id, run_id, next_token, [fetch_id] AS met FROM pages WHERE token = ''
    UNION ALL
    SELECT p.fetch_id, p.run_id, p.next_token, list_append(w.met, p.fetch_id)
    FROM walks AS w
    JOIN pages AS p ON p.run_id = w.run_id AND p.token = w.next_token
    WHERE NOT list_contains(w.met, p.fetch_id)
)
SELECT
    p.fetch_id,
    p.run_id,
    len(w.met) AS page_no,
    p.times_fetched,
    p.next_token IS NOT NULL AND n.fetch_id IS NULL AS next_missing
FROM pages AS p
LEFT JOIN walks AS w ON w.fetch_id = p.fetch_id
LEFT JOIN pages AS n ON n.run_id = p.run_id AND n.token = p.next_token
