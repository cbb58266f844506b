-- The first item of each feed and id, with its record type.
-- uses: feed_items
SELECT *, CASE feed WHEN 'articles' THEN 'article' WHEN 'blogs' THEN 'blog' WHEN 'reports' THEN 'report' END AS type
FROM feed_items
QUALIFY row_number() OVER (PARTITION BY feed, id ORDER BY response_id, feed_pos) = 1
