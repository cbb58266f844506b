-- The distinct authors, sites and categories of the curated rows.
-- uses: classified_bylines
SELECT 'author' AS dimension, author_name AS member_name FROM classified_bylines
UNION SELECT 'site', news_site FROM classified_bylines
UNION SELECT 'category', category FROM classified_bylines
