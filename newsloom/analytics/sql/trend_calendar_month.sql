-- uses: classified_bylines
SELECT *, (row_number() OVER (ORDER BY month NULLS FIRST, trend_count DESC, category))::INT AS row_no
FROM (
    SELECT date_trunc('month', published_ts)::TIMESTAMP AS month, category, count(*) AS trend_count
    FROM classified_bylines GROUP BY ALL
)
