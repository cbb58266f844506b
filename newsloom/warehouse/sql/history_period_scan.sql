-- uses: curated_rows
SELECT id, author_name, news_site, published_ts AS published_at, title, entity_company, category, year
FROM curated_rows WHERE published_ts >= '2023-07-01' AND published_ts < '2024-07-01'
