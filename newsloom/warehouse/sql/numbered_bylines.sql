-- The curated rows with the keys of freshly numbered dimensions.
-- uses: classified_bylines
SELECT (dense_rank() OVER (ORDER BY author_name NULLS FIRST))::INT AS author_id,
    (dense_rank() OVER (ORDER BY news_site NULLS FIRST))::INT AS site_id,
    (dense_rank() OVER (ORDER BY category NULLS FIRST))::INT AS category_id,
    author_name, news_site, category
FROM classified_bylines
