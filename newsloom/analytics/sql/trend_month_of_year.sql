-- uses: classified_bylines
SELECT *, (row_number() OVER (ORDER BY month NULLS FIRST, count DESC, category))::INT AS row_no
FROM (SELECT month(published_ts)::INT AS month, category, count(*) AS count FROM classified_bylines GROUP BY ALL)
