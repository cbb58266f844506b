-- The articles with their topic.
-- uses: articles, summary_topics
SELECT * EXCLUDE (text) FROM articles JOIN summary_topics ON text = coalesce(summary, '')
