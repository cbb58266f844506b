-- uses: numbered_bylines
SELECT DISTINCT author_id, site_id, category_id,
    count(*) OVER (PARTITION BY author_id, site_id, category_id) AS news_count,
    count(*) OVER (PARTITION BY author_id) AS author_total,
    count(*) OVER (PARTITION BY site_id) AS site_total,
    count(*) OVER (PARTITION BY category_id) AS category_total
FROM numbered_bylines
