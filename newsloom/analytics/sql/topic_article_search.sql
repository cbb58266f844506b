-- uses: articles
WITH split AS (
    SELECT id, ingest_seq, regexp_extract_all(lower(summary), '[\pL\pN]+') AS words FROM articles
), sized AS (
    SELECT id, ingest_seq, words, count(*) OVER () AS n, len(words) / avg(len(words)) OVER () AS relative_length
    FROM split WHERE len(words) > 0
), postings AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS df
    FROM (SELECT *, count(*) AS tf FROM (SELECT * EXCLUDE (words), unnest(words) AS word FROM sized) GROUP BY ALL)
), scored AS (
    SELECT category, id, ingest_seq,
        sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * relative_length))) AS score
    FROM postings
    JOIN (
        SELECT DISTINCT category, unnest(regexp_extract_all(lower(term), '[\pL\pN]+')) AS word FROM topic_lexicon
    ) USING (word)
    GROUP BY ALL
)
SELECT category, (row_number() OVER (PARTITION BY category ORDER BY round(score, 9) DESC, ingest_seq))::INT AS rank_no,
    id, score
FROM scored QUALIFY rank_no <= 20
