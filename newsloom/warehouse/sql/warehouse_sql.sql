-- uses: classified_bylines, star_dimensions
WITH counted AS (
    SELECT 'trend' AS statement, 'category' AS dimension, date_trunc('month', published_ts)::TIMESTAMP AS month,
        category AS member_name, count(*) AS n
    FROM classified_bylines GROUP BY ALL
    UNION ALL SELECT 'sources', 'site', NULL, news_site, count(*) FROM classified_bylines GROUP BY news_site
    UNION ALL SELECT 'authors', 'author', NULL, author_name, count(*) FROM classified_bylines
        WHERE news_site IS NOT NULL GROUP BY author_name
)
SELECT statement,
    (row_number() OVER (PARTITION BY statement ORDER BY month NULLS FIRST, n DESC, member_name))::INT AS row_no,
    month, member_id, member_name, n
FROM counted JOIN star_dimensions USING (dimension, member_name)
