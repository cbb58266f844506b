-- Both directions of every pair of entities that share an article.
-- uses: named_entities
SELECT a.term AS term_a, a.label AS label_a, b.term AS term_b, b.label AS label_b, count(*) AS n_articles
FROM named_entities a JOIN named_entities b USING (ingest_seq)
WHERE a.term <> b.term OR a.label <> b.label
GROUP BY ALL
