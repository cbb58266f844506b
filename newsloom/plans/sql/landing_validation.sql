-- uses: landed_records, parsed_times
SELECT line_id, file_name, id, CASE
    WHEN regexp_full_match(l.line, '[\t-\r ]*') THEN 'blank'
    WHEN r.line IS NULL THEN 'malformed'
    WHEN id IS NULL THEN 'no_id'
    WHEN line_id > min(line_id) OVER (PARTITION BY id) THEN 'repeated_id'
    WHEN coalesce(len(authors), 0) = 0 THEN 'no_authors'
    WHEN instant IS NULL THEN 'bad_time'
    ELSE 'ok' END AS status
FROM landing_lines l LEFT JOIN landed_records r USING (line_id) LEFT JOIN parsed_times ON text = published_at
