-- uses: entity_links, named_entities, articles
WITH coverage AS (SELECT term, label, count(*) AS n FROM named_entities GROUP BY ALL)
SELECT l.*, n_articles * (SELECT count(*) FROM articles) / (a.n * b.n) AS lift
FROM entity_links l
JOIN coverage a ON a.term = term_a AND a.label = label_a
JOIN coverage b ON b.term = term_b AND b.label = label_b
WHERE n_articles >= 2 AND [term_a, label_a] < [term_b, label_b]
