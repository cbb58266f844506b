-- Every arrival, with its two times parsed; an invalid one is null.
-- uses: parsed_times
SELECT a.*, 'article' AS type, p.instant AS published_ts, u.instant AS updated_ts
FROM feed_articles a
LEFT JOIN parsed_times p ON p.text = a.published_at
LEFT JOIN parsed_times u ON u.text = a.updated_at
