-- Every fetch, with its body as `page` if that is a well-formed JSON object.
SELECT *, nullif(page ->> 'nextPageToken', '') AS next_token
FROM (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body::JSON END AS page
    FROM api_pages
)
