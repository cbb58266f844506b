-- The categories in the order in which they win ties.
SELECT category, row_number() OVER (ORDER BY min(priority), category) AS place FROM topic_lexicon GROUP BY category
