-- uses: texts, text_mentions
WITH marked AS (
    SELECT DISTINCT *, 1 AS is_marked FROM (SELECT sample_id, unnest(spans, recursive := true) FROM annotated_summaries)
    WHERE start_pos IS NOT NULL AND n_tokens IS NOT NULL AND label IS NOT NULL
), found AS (
    SELECT DISTINCT sample_id, start_pos, n_tokens, label, 1 AS is_found
    FROM annotated_summaries JOIN texts USING (summary) JOIN text_mentions USING (text_no) WHERE spans IS NOT NULL
)
SELECT label, count(is_marked) AS n_marked, count(is_found) AS n_found, count(is_marked + is_found) AS n_correct,
    n_correct / nullif(n_found, 0) AS precision, n_correct / nullif(n_marked, 0) AS recall
FROM marked FULL JOIN found USING (sample_id, start_pos, n_tokens, label)
GROUP BY label
