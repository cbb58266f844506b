-- uses: classified_bylines
WITH written AS (
    SELECT DISTINCT author_name, ingest_seq, news_site, published_ts, category
    FROM classified_bylines WHERE author_name IS NOT NULL
), partners AS (
    SELECT a.author_name, count(DISTINCT b.author_name) - 1 AS n_coauthors
    FROM written a JOIN written b USING (ingest_seq) GROUP BY ALL
), topics AS (
    SELECT author_name, first(category ORDER BY n DESC, category) AS main_category
    FROM (SELECT author_name, category, count(*) AS n FROM written WHERE category <> '' GROUP BY ALL) GROUP BY ALL
)
SELECT author_name, count(*) AS n_articles, count(DISTINCT news_site) AS n_sites, n_coauthors,
    min(published_ts) AS first_published, max(published_ts) AS last_published, main_category
FROM written JOIN partners USING (author_name) LEFT JOIN topics USING (author_name)
GROUP BY ALL
