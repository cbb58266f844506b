-- uses: summary_topics
SELECT *, n / sum(n) OVER (PARTITION BY editor_category) AS editor_share,
    n / sum(n) OVER (PARTITION BY rule_category) AS rule_share
FROM (
    SELECT s.category AS editor_category, t.category AS rule_category, count(*) AS n,
        count(*) FILTER (decided_by = 'default') AS n_default
    FROM annotated_summaries s JOIN summary_topics t ON text = coalesce(summary, '')
    WHERE s.category IS NOT NULL GROUP BY ALL
)
