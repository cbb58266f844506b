-- uses: articles
SELECT id, published_ts, year(published_ts)::INT AS year, month(published_ts)::INT AS month,
    date_trunc('month', published_ts)::TIMESTAMP AS month_start
FROM articles
