-- uses: first_feed_items
SELECT feed, id, response_id, title, summary, news_site, published_at FROM first_feed_items
