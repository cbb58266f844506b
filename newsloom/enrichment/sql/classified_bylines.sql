-- One row per article and authors entry, with the article's topic.
-- uses: classified_articles
SELECT *, unnest(authors).name AS author_name FROM classified_articles
