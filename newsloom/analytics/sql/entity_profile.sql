-- uses: named_entities, classified_articles
SELECT term, label, sum(n_mentions)::BIGINT AS n_mentions, count(*) AS n_articles,
    min(published_ts) AS first_published, max(published_ts) AS last_published,
    first(news_site ORDER BY published_ts, ingest_seq) FILTER (published_ts IS NOT NULL) AS first_site,
    first(category ORDER BY n_in_category DESC, category) AS main_category
FROM (
    SELECT e.*, category, count(*) OVER (PARTITION BY term, label, category) AS n_in_category
    FROM named_entities e JOIN classified_articles USING (ingest_seq)
)
GROUP BY ALL
