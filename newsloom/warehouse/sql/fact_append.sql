-- uses: classified_bylines
WITH added AS (
    SELECT author_id, site_id, category_id, count(*) AS author_count
    FROM classified_bylines
    JOIN (SELECT author_name, min(author_id) AS author_id FROM stored_authors GROUP BY ALL) USING (author_name)
    JOIN (SELECT news_site, min(site_id) AS site_id FROM stored_sites GROUP BY ALL) USING (news_site)
    JOIN (SELECT category, min(category_id) AS category_id FROM stored_categories GROUP BY ALL) USING (category)
    WHERE author_id IS NOT NULL AND site_id IS NOT NULL AND category_id IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM stored_facts
UNION ALL SELECT *, count(*) OVER (PARTITION BY category_id), count(*) OVER (PARTITION BY site_id) FROM added
