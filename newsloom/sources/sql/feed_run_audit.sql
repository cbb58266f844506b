-- uses: accepted_responses, feed_items
WITH announcements AS (
    SELECT run_id, feed, json_extract_string(arg_min(body, response_id), '$.count')::BIGINT AS announced
    FROM accepted_responses GROUP BY ALL
), arrivals AS (
    SELECT *, row_number() OVER (PARTITION BY feed, id ORDER BY response_id) AS arrival FROM feed_items
), counts AS (
    SELECT run_id, feed, announced, count(arrival) AS n_items,
        count(DISTINCT [id]) FILTER (arrival > 0) AS n_ids, count(*) FILTER (arrival = 1) AS n_new
    FROM (SELECT DISTINCT run_id, feed FROM feed_pages)
    LEFT JOIN announcements USING (run_id, feed) LEFT JOIN arrivals USING (run_id, feed)
    GROUP BY ALL
)
SELECT *, if(announced < n_ids, 0, announced - n_ids) AS n_missing FROM counts
