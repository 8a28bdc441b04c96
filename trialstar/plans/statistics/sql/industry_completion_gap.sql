WITH classes AS (
    SELECT lead_sponsor_class, count(*) AS total, mean(is_completed::INT) AS rate
    FROM {{parsed_trials}}
    SEMI JOIN {{sponsor_classes}} USING (lead_sponsor_class)
    WHERE overall_status IS NOT NULL
    GROUP BY lead_sponsor_class
)
SELECT
    c.lead_sponsor_class,
    c.total AS class_total,
    c.rate AS class_rate,
    i.total AS industry_total,
    i.rate AS industry_rate,
    i.rate - c.rate AS gap,
    gap - 1.96 * sqrt(c.rate * (1 - c.rate) / c.total + i.rate * (1 - i.rate) / i.total) AS gap_low,
    gap + 1.96 * sqrt(c.rate * (1 - c.rate) / c.total + i.rate * (1 - i.rate) / i.total) AS gap_high
FROM classes AS c
JOIN classes AS i ON i.lead_sponsor_class = 'INDUSTRY' AND c.lead_sponsor_class <> 'INDUSTRY'
