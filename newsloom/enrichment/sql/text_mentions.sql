-- The gazetteer matches of each text that lie inside no longer match.
-- uses: text_tokens
WITH names AS (
    SELECT DISTINCT term, label, regexp_extract_all(term, '[\pL\pN]+|[^\t-\r ]') AS parts
    FROM gazetteer WHERE label IS NOT NULL
), name_tokens AS (
    SELECT term, label, len(parts)::INT AS n_tokens, generate_subscripts(parts, 1) - 1 AS place, unnest(parts) AS token
    FROM names
), starts AS MATERIALIZED (
    SELECT text_no, pos AS start_pos, term, label FROM text_tokens JOIN name_tokens USING (token) WHERE place = 0
), expected AS MATERIALIZED (
    SELECT *, start_pos + place AS pos FROM starts JOIN name_tokens USING (term, label)
), matches AS (
    SELECT text_no, start_pos, n_tokens, term, label FROM expected JOIN text_tokens USING (text_no, pos, token)
    GROUP BY text_no, start_pos, n_tokens, term, label HAVING count(*) = n_tokens
)
SELECT * FROM matches m
WHERE NOT EXISTS (
    SELECT 1 FROM matches o
    WHERE o.text_no = m.text_no AND o.n_tokens > m.n_tokens
        AND o.start_pos <= m.start_pos AND o.start_pos + o.n_tokens >= m.start_pos + m.n_tokens
)
