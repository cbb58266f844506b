-- uses: landed_bylines
WITH counted AS (
    SELECT 'trend_month_of_year' AS report, strftime(published_at, '%m') AS period, category AS name FROM landed_bylines
    UNION ALL SELECT 'trend_calendar_month', strftime(published_at, '%Y-%m'), category FROM landed_bylines
    UNION ALL SELECT 'active_sources', NULL, news_site FROM landed_bylines
    UNION ALL SELECT 'influential_sources', NULL, news_site FROM landed_bylines WHERE news_site IS NOT NULL
)
SELECT report,
    (row_number() OVER (PARTITION BY report ORDER BY period NULLS FIRST, count(*) DESC, name NULLS FIRST))::INT
        AS row_no,
    period, name, count(*) AS n
FROM counted GROUP BY report, period, name
