-- uses: article_words, classified_articles
WITH counts AS (
    SELECT category, word, count(*) AS n_in, (sum(count(*)) OVER (PARTITION BY word))::BIGINT AS n_all
    FROM article_words JOIN classified_articles USING (ingest_seq) WHERE decided_by = 'clear' GROUP BY category, word
)
SELECT category, (row_number() OVER (PARTITION BY category ORDER BY n_in * n_in / n_all DESC, word))::INT AS rank_no,
    word, n_in, n_all, n_in * n_in / n_all AS score,
    EXISTS (SELECT 1 FROM topic_lexicon l WHERE l.category = c.category AND lower(term) = word) AS in_lexicon
FROM counts c QUALIFY rank_no <= 20
