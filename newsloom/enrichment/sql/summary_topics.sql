-- The topic of every summary; the null summary stands under ''.
-- uses: texts, text_scores, ranked_categories
WITH best AS (
    SELECT * FROM text_scores JOIN ranked_categories USING (category)
    QUALIFY score = max(score) OVER (PARTITION BY text_no)
)
SELECT summary AS text,
    coalesce(arg_min(category, place), (SELECT category FROM ranked_categories WHERE place = 1)) AS category,
    coalesce(max(score), 0) AS score,
    CASE count(score) WHEN 0 THEN 'default' WHEN 1 THEN 'clear' ELSE 'tie' END AS decided_by
FROM texts LEFT JOIN best USING (text_no)
GROUP BY summary
UNION ALL SELECT '', '', 0, 'empty'
