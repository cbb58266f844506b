-- The keyword occurrences of each text.
-- uses: text_tokens
SELECT text_no, token, lower(token) AS word FROM text_tokens
WHERE lower(token) IN (SELECT lower(word) FROM word_tags WHERE tag IN ('NOUN', 'ADJ'))
