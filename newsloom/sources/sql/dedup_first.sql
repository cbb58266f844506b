SELECT id, ingest_seq, title, summary, news_site, published_at, updated_at,
    count(*) OVER (PARTITION BY id) AS n_received
FROM feed_articles
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingest_seq) = 1
