-- uses: trend_calendar_month
SELECT t.month, t.category, t.trend_count, t.trend_count / sum(t.trend_count) OVER (PARTITION BY t.month) AS share,
    (rank() OVER (PARTITION BY t.month ORDER BY t.trend_count DESC))::INT AS month_rank,
    t.trend_count - coalesce(one.trend_count, 0) AS change,
    (t.trend_count + coalesce(one.trend_count, 0) + coalesce(two.trend_count, 0)) / 3 AS avg_3m,
    coalesce(twelve.trend_count, 0) AS year_ago
FROM trend_calendar_month t
LEFT JOIN trend_calendar_month one ON one.category = t.category AND one.month = t.month - INTERVAL 1 MONTH
LEFT JOIN trend_calendar_month two ON two.category = t.category AND two.month = t.month - INTERVAL 2 MONTH
LEFT JOIN trend_calendar_month twelve ON twelve.category = t.category AND twelve.month = t.month - INTERVAL 12 MONTH
WHERE t.month IS NOT NULL
