-- uses: summary_tokens, articles, texts, text_phrases
WITH hosts AS MATERIALIZED (
    SELECT DISTINCT token, term FROM (SELECT DISTINCT token FROM summary_tokens)
    JOIN topic_lexicon ON term <> '' AND contains(lower(token), lower(term))
), hits AS (
    SELECT term, id, lower(token) AS host, count(*) OVER (PARTITION BY term, lower(token)) AS n
    FROM summary_tokens JOIN hosts USING (token)
), inside AS (
    SELECT term, count(*) AS n_hits, count(DISTINCT [id]) AS n_ids,
        first(host ORDER BY n DESC, host) FILTER (host <> lower(term)) AS top_host
    FROM hits GROUP BY ALL
), whole AS (
    SELECT term, count(*) AS n_whole
    FROM articles JOIN texts USING (summary) JOIN text_phrases USING (text_no) GROUP BY ALL
)
SELECT DISTINCT category, term, coalesce(n_hits, 0) AS substring_hits, coalesce(n_ids, 0) AS n_articles,
    coalesce(n_whole, 0) AS whole_hits, top_host
FROM topic_lexicon LEFT JOIN inside USING (term) LEFT JOIN whole USING (term)
