-- uses: dimension_upsert, classified_bylines
WITH ids AS (
    SELECT dimension, member_name, min(member_id) AS member_id FROM dimension_upsert GROUP BY ALL
), sides AS (
    SELECT author_id, site_id, category_id, author_count, 'kept' AS side FROM stored_facts
    WHERE author_id IS NOT NULL AND site_id IS NOT NULL AND category_id IS NOT NULL
    UNION ALL
    SELECT a.member_id, s.member_id, c.member_id, 1, 'inserted' FROM classified_bylines
    JOIN ids a ON a.dimension = 'author' AND a.member_name = author_name
    JOIN ids s ON s.dimension = 'site' AND s.member_name = news_site
    JOIN ids c ON c.dimension = 'category' AND c.member_name = category
)
SELECT author_id, site_id, category_id, coalesce(sum(author_count), 0)::BIGINT AS author_count,
    count(*) OVER (PARTITION BY category_id) AS category_count, count(*) OVER (PARTITION BY site_id) AS site_count,
    if(count(DISTINCT side) = 2, 'updated', min(side)) AS change
FROM sides GROUP BY author_id, site_id, category_id
