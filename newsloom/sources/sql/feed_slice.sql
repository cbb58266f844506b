-- uses: feed_items
SELECT response_id, feed_pos, run_id, feed, id, title, published_at FROM feed_items WHERE feed_pos BETWEEN 1 AND 10
