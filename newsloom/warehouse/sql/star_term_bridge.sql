-- uses: classified_articles, named_entities, article_words
WITH keyed AS (
    SELECT id, ingest_seq, (dense_rank() OVER (ORDER BY news_site NULLS FIRST))::INT AS site_id,
        (dense_rank() OVER (ORDER BY category NULLS FIRST))::INT AS category_id
    FROM classified_articles WHERE len(authors) > 0
), terms AS (
    SELECT ingest_seq, label AS kind, term FROM named_entities
    UNION SELECT ingest_seq, 'KEYWORD', word FROM article_words
)
SELECT id, (dense_rank() OVER (ORDER BY kind, term))::INT AS term_id, kind, term, site_id, category_id
FROM keyed JOIN terms USING (ingest_seq)
