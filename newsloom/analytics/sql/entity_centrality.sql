-- uses: entity_links, named_entities
WITH RECURSIVE edges AS MATERIALIZED (
    SELECT *, n_articles / sum(n_articles) OVER (PARTITION BY term_a, label_a) AS share FROM entity_links
), nodes AS MATERIALIZED (
    SELECT term, label, count(term_b) AS degree, count(*) OVER () AS n
    FROM (SELECT DISTINCT term, label FROM named_entities) LEFT JOIN edges ON term_a = term AND label_a = label
    GROUP BY term, label
), scores (iteration, term, label, degree, n, score) AS (
    SELECT 0, *, 1 / n FROM nodes
    UNION ALL
    SELECT iteration + 1, term, label, degree, n,
        0.15 / n + 0.85 * (coalesce(received, 0) + (SELECT coalesce(sum(score), 0) FROM scores WHERE degree = 0) / n)
    FROM scores LEFT JOIN (
        SELECT term_b, label_b, sum(score * share) AS received
        FROM scores JOIN edges ON term_a = term AND label_a = label GROUP BY ALL
    ) ON term_b = term AND label_b = label
    WHERE iteration < 20
)
SELECT term, label, degree, score FROM scores WHERE iteration = 20
