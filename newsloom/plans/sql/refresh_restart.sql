-- uses: classified_bylines
SELECT author_name, news_site, category, count(*) AS history_rows,
    if(author_name IS NULL OR news_site IS NULL, NULL, count(*)) AS author_count
FROM classified_bylines GROUP BY author_name, news_site, category
