-- uses: stored_members, byline_names
WITH numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY dimension ORDER BY member_name NULLS FIRST) AS new_id
    FROM (SELECT * FROM stored_members UNION ALL BY NAME SELECT * FROM byline_names)
), clear AS (
    SELECT dimension, member_id, min(new_id)::INT AS id FROM numbered
    GROUP BY dimension, member_id HAVING count(DISTINCT new_id) = 1
)
SELECT a.id AS author_id, s.id AS site_id, c.id AS category_id, count(*) AS n_old_rows,
    coalesce(sum(f.author_count), 0)::BIGINT AS author_count
FROM stored_facts f
JOIN clear a ON a.dimension = 'author' AND a.member_id = f.author_id
JOIN clear s ON s.dimension = 'site' AND s.member_id = f.site_id
JOIN clear c ON c.dimension = 'category' AND c.member_id = f.category_id
GROUP BY a.id, s.id, c.id
