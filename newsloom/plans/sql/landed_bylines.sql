-- The curated rows of the landed records.
-- uses: landed_records, summary_annotations, parsed_times
SELECT line_id, (generate_subscripts(authors, 1) - 1)::INT AS author_pos,
    id, summary, news_site, instant AS published_at, updated_at, title, type, unnest(authors).name AS author_name,
    entity_company, entity_people, entity_place, key_words, category, year(instant)::INT AS year
FROM landed_records r
JOIN summary_annotations a ON a.text = coalesce(summary, '')
LEFT JOIN parsed_times p ON p.text = r.published_at
