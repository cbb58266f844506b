-- Each text's hits per category, where there are any.
-- uses: text_tokens
WITH hosts AS MATERIALIZED (
    SELECT token, category FROM (SELECT DISTINCT token FROM text_tokens)
    JOIN topic_lexicon ON term <> '' AND contains(lower(token), lower(term))
)
SELECT text_no, category, count(*) AS score FROM text_tokens JOIN hosts USING (token) GROUP BY ALL
