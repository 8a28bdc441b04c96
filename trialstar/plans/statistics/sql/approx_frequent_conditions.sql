SELECT condition_name, count(*) AS approx_count, (sum(count(*)) OVER ())::BIGINT AS total_entries
FROM {{condition_mentions}}
GROUP BY condition_name
QUALIFY 200 * approx_count >= total_entries
