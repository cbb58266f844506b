-- One row per token of each text.
-- uses: texts
SELECT text_no, (generate_subscripts(tokens, 1) - 1)::INT AS pos, unnest(tokens) AS token FROM texts
