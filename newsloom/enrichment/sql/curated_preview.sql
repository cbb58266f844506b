-- uses: curated_articles
SELECT (row_number() OVER (ORDER BY id NULLS FIRST, author_name NULLS FIRST))::INT AS row_no, *
FROM curated_articles QUALIFY row_no <= 10
