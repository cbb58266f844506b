-- uses: articles
SELECT id, (generate_subscripts(authors, 1) - 1)::INT AS author_pos, unnest(authors).name AS author_name, news_site
FROM articles
