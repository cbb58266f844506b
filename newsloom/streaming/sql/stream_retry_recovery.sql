SELECT r.response_id, r.run_id, r.feed, r.page_offset, s.response_id AS retry_id,
    (epoch_us(s.fetched_at) - epoch_us(r.fetched_at)) // 1000 AS wait_ms
FROM feed_pages r
LEFT JOIN feed_pages s ON s.run_id = r.run_id AND s.feed = r.feed AND s.page_offset = r.page_offset
    AND s.status_code = 200
    AND s.fetched_at > r.fetched_at AND s.fetched_at <= r.fetched_at + INTERVAL 10 MINUTE
WHERE r.status_code = 429
QUALIFY row_number() OVER (PARTITION BY r.response_id ORDER BY s.fetched_at, s.response_id) = 1
