-- uses: landed_bylines
SELECT * EXCLUDE (line_id, author_pos) FROM landed_bylines
