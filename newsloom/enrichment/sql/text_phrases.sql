-- Each place at which the tokens of a lexicon term stand in a text, ignoring case.
-- uses: text_tokens
WITH terms AS (
    SELECT DISTINCT term, regexp_extract_all(lower(term), '[\pL\pN]+|[^\t-\r ]') AS parts FROM topic_lexicon
), term_tokens AS (
    SELECT term, len(parts) AS n_tokens, generate_subscripts(parts, 1) - 1 AS place, unnest(parts) AS part FROM terms
)
SELECT text_no, term, pos - place AS start_pos FROM text_tokens JOIN term_tokens ON part = lower(token)
GROUP BY text_no, term, start_pos, n_tokens HAVING count(*) = n_tokens
