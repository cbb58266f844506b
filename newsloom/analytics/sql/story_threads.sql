-- uses: article_names, articles
WITH RECURSIVE links AS MATERIALIZED (
    SELECT a.ingest_seq AS source, b.ingest_seq AS target
    FROM article_names a JOIN article_names b USING (term, label)
    WHERE label IN ('ORG', 'PRODUCT')
        AND b.published_ts BETWEEN a.published_ts - INTERVAL 48 HOUR AND a.published_ts + INTERVAL 48 HOUR
    GROUP BY source, target HAVING count(DISTINCT label) = 2
), reached (ingest_seq, thread_seq) USING KEY (ingest_seq) AS (
    SELECT ingest_seq, ingest_seq FROM articles
    UNION ALL
    SELECT target, min(news.thread_seq)
    FROM reached news JOIN links ON source = news.ingest_seq JOIN recurring.reached known ON known.ingest_seq = target
    WHERE news.thread_seq < known.thread_seq GROUP BY target
)
SELECT id, thread_seq, count(*) OVER thread AS thread_size, count(DISTINCT news_site) OVER thread AS n_sites
FROM articles JOIN reached USING (ingest_seq) WINDOW thread AS (PARTITION BY thread_seq)
