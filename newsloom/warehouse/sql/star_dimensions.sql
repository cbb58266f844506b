-- uses: byline_names
SELECT dimension, (row_number() OVER (PARTITION BY dimension ORDER BY member_name NULLS FIRST))::INT AS member_id,
    member_name
FROM byline_names
