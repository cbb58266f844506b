-- uses: first_feed_items
SELECT type, id, response_id, title, summary, news_site, published_at, updated_at, len(authors)::INT AS n_authors
FROM first_feed_items WHERE type IS NOT NULL
