-- uses: named_entities
WITH weekly AS (
    SELECT term, label, date_trunc('week', published_ts)::DATE AS week, count(*) AS n_articles
    FROM named_entities WHERE published_ts IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT w.*, coalesce(sum(e.n_articles), 0) / 8 AS baseline
    FROM weekly w
    LEFT JOIN weekly e ON e.term = w.term AND e.label = w.label AND e.week BETWEEN w.week - 56 AND w.week - 7
    GROUP BY ALL
)
SELECT * FROM compared WHERE n_articles >= 3 AND n_articles >= 4 * baseline
