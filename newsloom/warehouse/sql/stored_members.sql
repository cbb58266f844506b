-- The rows of the three stored dimensions.
SELECT 'author' AS dimension, author_id AS member_id, author_name AS member_name FROM stored_authors
UNION ALL SELECT 'site', site_id, news_site FROM stored_sites
UNION ALL SELECT 'category', category_id, category FROM stored_categories
