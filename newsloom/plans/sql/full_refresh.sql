-- uses: first_feed_items, summary_topics, parsed_times
WITH landed AS (
    SELECT * FROM first_feed_items WHERE feed = 'articles'
), history AS (
    SELECT unnest(authors).name AS author_name, news_site, category, instant
    FROM landed JOIN summary_topics t ON t.text = coalesce(summary, '')
    LEFT JOIN parsed_times p ON p.text = published_at
)
SELECT 'landing' AS dataset, count(*) AS row_count, count(*) AS total FROM landed
UNION ALL SELECT 'history', count(*), count(*) FROM history
UNION ALL SELECT 'dim_author', count(DISTINCT [author_name]), count(DISTINCT [author_name]) FROM history
UNION ALL SELECT 'dim_site', count(DISTINCT [news_site]), count(DISTINCT [news_site]) FROM history
UNION ALL SELECT 'dim_category', count(DISTINCT [category]), count(DISTINCT [category]) FROM history
UNION ALL SELECT 'fact_news', count(DISTINCT [author_name, news_site, category]), count(*) FROM history
    WHERE author_name IS NOT NULL AND news_site IS NOT NULL
UNION ALL SELECT 'trend_month_of_year', count(DISTINCT (month(instant), category)), count(*) FROM history
UNION ALL SELECT 'trend_calendar_month', count(DISTINCT (date_trunc('month', instant), category)), count(*) FROM history
UNION ALL SELECT 'active_sources', count(DISTINCT [news_site]), count(*) FROM history
UNION ALL SELECT 'influential_sources', count(DISTINCT news_site), count(news_site) FROM history
