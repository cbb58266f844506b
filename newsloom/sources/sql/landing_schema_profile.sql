-- uses: landed_records
SELECT regexp_replace(t.fullkey[3:], '\[\d+\]', '[]', 'g') AS path,
    CASE WHEN t.type IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(t.type)
        WHEN t.type = 'VARCHAR' THEN 'string' ELSE 'number' END AS json_type,
    count(*) AS n_values, count(DISTINCT line_id) AS n_lines,
    count(DISTINCT line_id) / (SELECT count(*) FROM landed_records) AS share
FROM landed_records r, json_tree(r.line) t
WHERE t.fullkey <> '$'
GROUP BY 1, 2
