-- uses: article_entities, article_keywords, topic_classify
SELECT e.*, key_words, category
FROM article_entities e
JOIN article_keywords k ON k.id IS NOT DISTINCT FROM e.id
JOIN topic_classify t ON t.id IS NOT DISTINCT FROM e.id
