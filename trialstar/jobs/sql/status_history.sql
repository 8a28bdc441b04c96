WITH updates AS (
    SELECT *, age + rank() OVER (PARTITION BY nct_id, overall_status ORDER BY age DESC) AS island
    FROM (
        SELECT DISTINCT
            nct_id,
            overall_status,
            extracted_at,
            dense_rank() OVER (PARTITION BY nct_id ORDER BY extracted_at DESC, update_id DESC) AS age
        FROM trial_updates
        WHERE nct_id IS NOT NULL AND overall_status IS NOT NULL
    )
)
SELECT
    nct_id,
    rank() OVER periods AS period_no,
    overall_status,
    lag(overall_status) OVER periods AS previous_status,
    min(extracted_at) AS valid_from,
    lead(min(extracted_at)) OVER periods AS valid_to,
    count(*) AS n_updates
FROM updates
GROUP BY nct_id, overall_status, island
WINDOW periods AS (PARTITION BY nct_id ORDER BY max(age) DESC)
