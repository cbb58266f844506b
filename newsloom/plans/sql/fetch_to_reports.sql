-- uses: accepted_responses, feed_items, summary_topics, parsed_times
WITH completed AS (
    SELECT run_id, feed
    FROM feed_pages p LEFT JOIN accepted_responses a USING (run_id, feed, page_offset)
    WHERE feed = 'articles'
    GROUP BY ALL
    HAVING count(a.response_id) = count(*) AND count(*) FILTER (p.status_code != 429 AND p.response_id < a.response_id) < 2
), delivered AS (
    SELECT * FROM feed_items JOIN completed USING (run_id, feed)
), landed AS (
    SELECT * FROM delivered QUALIFY row_number() OVER (PARTITION BY id ORDER BY response_id, feed_pos) = 1
), history AS (
    SELECT unnest(authors).name AS author_name, news_site, category, instant
    FROM landed JOIN summary_topics t ON t.text = coalesce(summary, '')
    LEFT JOIN parsed_times p ON p.text = published_at
)
SELECT 'fetch' AS dataset, (SELECT count(*) FROM completed) AS row_count, count(*) AS total, 1 AS start_no FROM delivered
UNION ALL SELECT 'landing', count(*), count(*), 1 FROM landed
UNION ALL SELECT 'history', count(*), count(*), 1 FROM history
UNION ALL SELECT 'dim_author', count(DISTINCT [author_name]), count(DISTINCT [author_name]), 2 FROM history
UNION ALL SELECT 'dim_site', count(DISTINCT [news_site]), count(DISTINCT [news_site]), 2 FROM history
UNION ALL SELECT 'dim_category', count(DISTINCT [category]), count(DISTINCT [category]), 2 FROM history
UNION ALL SELECT 'fact_news', count(DISTINCT [author_name, news_site, category]), count(*), 2 FROM history
    WHERE author_name IS NOT NULL AND news_site IS NOT NULL
UNION ALL SELECT 'trend_month_of_year', count(DISTINCT (month(instant), category)), count(*), 2 FROM history
UNION ALL SELECT 'trend_calendar_month', count(DISTINCT (date_trunc('month', instant), category)), count(*), 2 FROM history
UNION ALL SELECT 'active_sources', count(DISTINCT [news_site]), count(*), 2 FROM history
UNION ALL SELECT 'influential_sources', count(DISTINCT news_site), count(news_site), 2 FROM history
