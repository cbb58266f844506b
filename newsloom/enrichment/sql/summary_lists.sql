-- The four lists of every summary; an empty list is null.
-- uses: texts, text_mentions, text_keywords
WITH names AS (
    SELECT text_no,
        string_agg(DISTINCT term, ', ' ORDER BY term) FILTER (label = 'ORG') AS entity_company,
        string_agg(DISTINCT term, ', ' ORDER BY term) FILTER (label = 'PERSON') AS entity_people,
        string_agg(DISTINCT term, ', ' ORDER BY term) FILTER (label = 'LOC') AS entity_place
    FROM text_mentions GROUP BY ALL
), words AS (
    SELECT text_no, string_agg(DISTINCT token, ', ' ORDER BY token) AS key_words, count(DISTINCT token) AS n_keywords
    FROM text_keywords GROUP BY ALL
)
SELECT summary AS text, entity_company, entity_people, entity_place, key_words, n_keywords
FROM texts LEFT JOIN names USING (text_no) LEFT JOIN words USING (text_no)
