-- uses: first_feed_items
SELECT id, title, summary, news_site, published_at, updated_at, type, len(authors)::INT AS n_authors,
    if(authors IS NULL, NULL, coalesce(array_to_string([e.name FOR e IN authors], '|'), '')) AS author_names
FROM first_feed_items WHERE feed = 'articles'
