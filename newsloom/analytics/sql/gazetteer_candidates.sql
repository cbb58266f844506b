-- uses: articles, texts, text_tokens, text_mentions
WITH unexplained AS (
    SELECT *, pos - row_number() OVER (PARTITION BY text_no ORDER BY pos) AS run
    FROM text_tokens
    ANTI JOIN (
        SELECT text_no, unnest(range(start_pos, start_pos + n_tokens)) AS pos FROM text_mentions
    ) USING (text_no, pos)
    ANTI JOIN (SELECT word FROM word_tags WHERE tag <> 'PROPN') ON lower(word) = lower(token)
    WHERE regexp_matches(token, '^\p{Lu}')
), runs AS (
    SELECT text_no, string_agg(token, ' ' ORDER BY pos) AS candidate FROM unexplained GROUP BY text_no, run
)
SELECT candidate, count(*) AS n_mentions, count(DISTINCT ingest_seq) AS n_articles, count(DISTINCT news_site) AS n_sites
FROM articles JOIN texts USING (summary) JOIN runs USING (text_no)
GROUP BY candidate HAVING n_articles >= 2
