-- uses: curated_rows
SELECT id, summary, news_site, published_at, updated_at, title, type, author_name,
    entity_company, entity_people, entity_place, key_words, category
FROM curated_rows
