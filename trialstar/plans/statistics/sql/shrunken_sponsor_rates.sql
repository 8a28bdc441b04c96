WITH sponsors AS (
    SELECT
        lead_sponsor_class,
        sponsor_name,
        count(*) AS concluded,
        count(*) FILTER (is_abandoned) AS abandoned,
        sum(abandoned) OVER class / sum(concluded) OVER class AS class_rate
    FROM {{parsed_trials}}
    WHERE (is_completed OR is_abandoned) AND lead_sponsor_class <> ''
    GROUP BY lead_sponsor_class, sponsor_name
    WINDOW class AS (PARTITION BY lead_sponsor_class)
), likelihoods AS (
    SELECT
        k,
        sum(
            lgamma(abandoned + k * class_rate) - lgamma(k * class_rate)
            + lgamma(concluded - abandoned + k * (1 - class_rate)) - lgamma(k * (1 - class_rate))
            - lgamma(concluded + k) + lgamma(k)
        ) AS log_likelihood
    FROM (SELECT *, 1::BIGINT << unnest(range(11)) AS k FROM sponsors WHERE class_rate NOT IN (0, 1))
    GROUP BY k
)
SELECT *, (abandoned + prior_strength * class_rate) / (concluded + prior_strength) AS shrunken_rate
FROM (
    SELECT
        *,
        (SELECT coalesce(first(k ORDER BY round(log_likelihood, 8) DESC, k), 1) FROM likelihoods) AS prior_strength
    FROM sponsors
)
