WITH followed AS (
    SELECT
        *,
        (is_completed OR is_abandoned) AND end_day IS NOT NULL AS has_event,
        (if(has_event, end_day, DATE '2024-12-31') - start_day) // 30 AS last_month
    FROM {{parsed_trials}}
    WHERE start_day IS NOT NULL
        AND lead_sponsor_class <> ''
        AND overall_status <> 'UNKNOWN'
        AND (NOT (is_completed OR is_abandoned) OR any_end >= start_day)
), months AS (
    SELECT
        lead_sponsor_class,
        month_no,
        count(*) AS at_risk,
        count(*) FILTER (has_event AND is_completed AND last_month = month_no) AS completed,
        count(*) FILTER (has_event AND is_abandoned AND last_month = month_no) AS abandoned
    FROM (SELECT DISTINCT lead_sponsor_class, last_month AS month_no FROM followed WHERE has_event)
    JOIN followed USING (lead_sponsor_class)
    WHERE last_month >= month_no
    GROUP BY lead_sponsor_class, month_no
), survival AS (
    SELECT
        *,
        coalesce(product(1 - (completed + abandoned) / at_risk) OVER (
            PARTITION BY lead_sponsor_class ORDER BY month_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), 1) AS still_open
    FROM months
)
SELECT
    * EXCLUDE (still_open),
    sum(still_open * completed / at_risk) OVER so_far AS cum_completed,
    sum(still_open * abandoned / at_risk) OVER so_far AS cum_abandoned
FROM survival
WINDOW so_far AS (PARTITION BY lead_sponsor_class ORDER BY month_no)
