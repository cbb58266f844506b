-- uses: landed_bylines
SELECT line_id, author_pos, id, author_name, entity_company, entity_people, entity_place, key_words, category, year
FROM landed_bylines
