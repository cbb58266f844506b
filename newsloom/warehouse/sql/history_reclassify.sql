-- uses: classified_articles, texts, text_tokens, ranked_categories
WITH hosts AS MATERIALIZED (
    SELECT token, category FROM (SELECT DISTINCT token FROM text_tokens)
    JOIN topic_lexicon ON added_on < '2025-01-01' AND term <> '' AND contains(lower(token), lower(term))
), scores AS (
    SELECT text_no, category, place, count(*) AS score
    FROM text_tokens JOIN hosts USING (token) JOIN ranked_categories USING (category) GROUP BY ALL
), earlier AS (
    SELECT text_no, first(category ORDER BY score DESC, place) AS best FROM scores GROUP BY ALL
), compared AS (
    SELECT id, year(published_ts)::INT AS year,
        coalesce(best, (SELECT category FROM ranked_categories WHERE place = 1)) AS old_category,
        category AS new_category, len(authors) AS n_rows
    FROM classified_articles JOIN texts USING (summary) LEFT JOIN earlier USING (text_no)
)
SELECT * FROM compared WHERE n_rows > 0 AND old_category <> new_category
