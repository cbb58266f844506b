-- uses: received_articles, summary_annotations
WITH loaded AS (
    SELECT *, CASE WHEN fetched_at < '2024-01-01' THEN 1 WHEN fetched_at < '2025-07-01' THEN 2 ELSE 3 END AS batch_no
    FROM received_articles
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_no, ingest_seq) = 1
)
SELECT id, unnest(authors).name AS author_name, news_site, entity_company, key_words, category,
    year(published_ts)::INT AS year, batch_no
FROM loaded JOIN summary_annotations ON text = coalesce(summary, '')
