-- uses: article_words, articles
WITH volumes AS (
    SELECT date_trunc('month', published_ts)::TIMESTAMP AS month, count(*) AS n FROM articles GROUP BY ALL
), counts AS (
    SELECT date_trunc('month', published_ts)::TIMESTAMP AS month, word, count(*) AS n FROM article_words GROUP BY ALL
), compared AS (
    SELECT c.month, c.word, c.n AS n_articles, coalesce(b.n, 0) AS n_before,
        (c.n * (coalesce(p.n, 0) + 1)) / ((coalesce(b.n, 0) + 1) * t.n) AS growth
    FROM counts c JOIN volumes t ON t.month = c.month
    LEFT JOIN counts b ON b.word = c.word AND b.month = c.month - INTERVAL 1 MONTH
    LEFT JOIN volumes p ON p.month = c.month - INTERVAL 1 MONTH
    WHERE c.n >= 3
)
SELECT month, (row_number() OVER (PARTITION BY month ORDER BY growth DESC, word))::INT AS rank_no, word, n_articles,
    n_before, growth
FROM compared QUALIFY rank_no <= 20
