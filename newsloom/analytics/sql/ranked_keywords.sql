-- uses: article_words, articles
WITH scored AS (
    SELECT *, tf * (1 + ln(((SELECT count(*) FROM articles) + 1) / (df + 1))) AS score
    FROM (SELECT id, word, tf, count(*) OVER (PARTITION BY word) AS df FROM article_words)
)
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY score DESC, word))::INT AS rank_no, word, tf, df, score
FROM scored QUALIFY rank_no <= 5
