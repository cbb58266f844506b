-- Each article's distinct companies, people and places.
-- uses: article_names
SELECT * FROM article_names WHERE label IN ('ORG', 'PERSON', 'LOC')
