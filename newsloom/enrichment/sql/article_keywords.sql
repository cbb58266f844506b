-- uses: articles, summary_lists
SELECT id, coalesce(key_words, '') AS key_words, coalesce(n_keywords, 0)::INT AS n_keywords
FROM articles LEFT JOIN summary_lists ON text = summary
