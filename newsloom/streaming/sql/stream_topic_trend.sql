-- uses: trend_calendar_month
SELECT month, category, trend_count FROM trend_calendar_month
