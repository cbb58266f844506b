-- The decoded entries of the accepted responses.
-- uses: accepted_responses
WITH pages AS (
    SELECT response_id, run_id, feed, page_offset, from_json(json_extract(body, '$.results'),
        '[{"id": "BIGINT", "title": "VARCHAR", "summary": "VARCHAR", "news_site": "VARCHAR",
           "published_at": "VARCHAR", "updated_at": "VARCHAR", "authors": [{"name": "VARCHAR"}]}]') AS results
    FROM accepted_responses
), entries AS (
    SELECT response_id, page_offset + generate_subscripts(results, 1) - 1 AS feed_pos, run_id, feed,
        unnest(results) AS item
    FROM pages
)
SELECT response_id, feed_pos, run_id, feed, unnest(item) FROM entries WHERE item IS NOT NULL
