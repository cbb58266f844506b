-- uses: landed_records
SELECT id, title, summary, news_site, published_at, updated_at, json_extract_string(line, '$.url') AS url, type,
    len(authors)::INT AS n_authors
FROM landed_records
