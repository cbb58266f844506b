-- uses: article_words
WITH RECURSIVE held AS MATERIALIZED (
    SELECT ingest_seq, word FROM article_words
), grown (pass, word, category, round_no, support, share) AS (
    SELECT DISTINCT 0, lower(term), category, 0, 0::BIGINT, 0::DOUBLE FROM topic_lexicon
    UNION ALL (
        WITH votes AS (
            SELECT ingest_seq, category, rank() OVER (PARTITION BY ingest_seq ORDER BY count(*) DESC) AS place
            FROM held JOIN grown USING (word) GROUP BY ingest_seq, category
        ), labelled AS (
            SELECT ingest_seq, min(category) AS category
            FROM votes WHERE place = 1 GROUP BY ingest_seq HAVING count(*) = 1
        ), counts AS (
            SELECT word, category, (SELECT max(pass) + 1 FROM grown) AS round_no,
                count(*) AS support, count(*) / sum(count(*)) OVER (PARTITION BY word) AS share
            FROM held JOIN labelled USING (ingest_seq) GROUP BY word, category
        )
        SELECT pass + 1, * EXCLUDE (pass) FROM grown WHERE pass < 3
        UNION ALL
        SELECT round_no, *
        FROM counts ANTI JOIN grown USING (word) WHERE round_no <= 3 AND support >= 5 AND share >= 0.8
    )
)
SELECT * EXCLUDE (pass) FROM grown WHERE pass = 3 AND round_no > 0
