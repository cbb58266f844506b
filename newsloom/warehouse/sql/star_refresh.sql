-- uses: numbered_bylines
SELECT *, count(*) OVER (PARTITION BY category_id) AS category_count, count(*) OVER (PARTITION BY site_id) AS site_count
FROM (SELECT *, count(*) AS author_count FROM numbered_bylines GROUP BY ALL)
WHERE author_name IS NOT NULL AND news_site IS NOT NULL
