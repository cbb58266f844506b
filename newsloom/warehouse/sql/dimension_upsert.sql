-- uses: stored_members, byline_names
WITH kept AS (SELECT DISTINCT * FROM stored_members WHERE member_id IS NOT NULL)
SELECT *, false AS is_new FROM kept
UNION ALL
SELECT dimension, coalesce(last_id, 0) + row_number() OVER (PARTITION BY dimension ORDER BY member_name), member_name,
    true
FROM byline_names ANTI JOIN kept USING (dimension, member_name)
LEFT JOIN (SELECT dimension, max(member_id) AS last_id FROM kept GROUP BY ALL) USING (dimension)
WHERE member_name IS NOT NULL
