-- Each page's first response with status 200 and a results array.
SELECT * FROM feed_pages
WHERE status_code = 200 AND CASE WHEN json_valid(body) THEN json_type(body, '$.results') = 'ARRAY' END
QUALIFY row_number() OVER (PARTITION BY run_id, feed, page_offset ORDER BY response_id) = 1
