WITH last_saves AS (
    SELECT DISTINCT ON (run_id) * FROM extract_checkpoints ORDER BY run_id, saved_at DESC, checkpoint_id DESC
)
SELECT
    run_id,
    CASE
        WHEN checkpoint_id IS NULL THEN 'start_over'
        WHEN next_page_token = '' THEN 'finished'
        ELSE 'resume'
    END AS run_state,
    nullif(next_page_token, '') AS resume_token,
    coalesce(page, 0) AS pages_done,
    coalesce(total_processed, 0) AS studies_done,
    count(fetch_id) FILTER (saved_at IS NULL OR fetched_at > saved_at) AS unsaved_fetches
FROM api_pages
FULL JOIN last_saves USING (run_id)
GROUP BY ALL
