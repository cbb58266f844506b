-- uses: accepted_responses, feed_items
WITH pages AS (
    SELECT run_id, feed, page_offset, count(*) AS n_responses,
        count(*) FILTER (status_code = 429) AS n_rate_limited,
        count(*) FILTER (status_code NOT IN (200, 429)) AS n_errors,
        arg_max(status_code, response_id) AS last_status
    FROM feed_pages GROUP BY ALL
), served AS (
    SELECT a.run_id, a.feed, a.page_offset, count(i.feed_pos) AS n
    FROM accepted_responses a LEFT JOIN feed_items i USING (response_id) GROUP BY ALL
)
SELECT run_id, feed, page_offset, n_responses, n_rate_limited, n_errors, 60 * n_rate_limited AS wait_seconds,
    coalesce(n, 0) AS n_items,
    CASE WHEN n > 0 THEN 'ok' WHEN n = 0 THEN 'empty' WHEN last_status = 429 THEN 'rate_limited'
        WHEN last_status = 200 THEN 'unreadable' ELSE 'failed' END AS outcome
FROM pages LEFT JOIN served USING (run_id, feed, page_offset)
