-- uses: classified_articles, texts, text_phrases, ranked_categories
WITH scores AS (
    SELECT text_no, category, place, count(*) AS score
    FROM text_phrases JOIN topic_lexicon USING (term) JOIN ranked_categories USING (category) GROUP BY ALL
), best AS (
    SELECT * FROM scores QUALIFY row_number() OVER (PARTITION BY text_no ORDER BY score DESC, place) = 1
), decided AS (
    SELECT id, coalesce(b.category, if(summary <> '', 'unclassified', '')) AS category,
        coalesce(b.score, 0) AS score, a.category AS usual
    FROM classified_articles a LEFT JOIN texts USING (summary) LEFT JOIN best b USING (text_no)
)
SELECT id, category, score, category <> usual AS differs FROM decided
