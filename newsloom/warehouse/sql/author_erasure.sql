-- uses: numbered_bylines
WITH remaining AS (
    SELECT author_name, news_site, category, count(*) AS history_rows, author_id,
        author_name IS NOT NULL AND news_site IS NOT NULL AS is_fact
    FROM numbered_bylines
    WHERE author_name IS NULL
        OR lower(trim(regexp_replace(author_name, '[\t-\r ]+', ' ', 'g'), ' ')) NOT IN ('guest contributor', 'wire desk')
    GROUP BY ALL
)
SELECT * EXCLUDE (is_fact), if(is_fact, history_rows, NULL) AS author_count,
    if(is_fact, count(*) OVER (PARTITION BY is_fact, category), NULL) AS category_count,
    if(is_fact, count(*) OVER (PARTITION BY is_fact, news_site), NULL) AS site_count
FROM remaining
