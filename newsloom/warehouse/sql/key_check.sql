-- uses: stored_members
WITH foreign_keys AS (
    SELECT unnest(['author', 'site', 'category']) AS dimension, unnest([author_id, site_id, category_id]) AS member_id
    FROM stored_facts
)
SELECT if(dimension = 'category', 'stored_categories', 'stored_' || dimension || 's') AS table_name,
    dimension || '_id' AS column_name, if(member_id IS NULL, 'null_key', 'repeated_key') AS violation,
    member_id AS key_value, count(*) AS n_rows
FROM stored_members GROUP BY dimension, member_id HAVING member_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'stored_facts', dimension || '_id', 'orphan', member_id, count(*)
FROM foreign_keys ANTI JOIN stored_members USING (dimension, member_id)
WHERE member_id IS NOT NULL GROUP BY dimension, member_id
