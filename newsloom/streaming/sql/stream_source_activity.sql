-- uses: articles
SELECT published_ts::DATE AS day, news_site,
    count(*) FILTER (fetched_at <= published_ts + INTERVAL 168 HOUR) AS n_on_time,
    count(*) FILTER (fetched_at > published_ts + INTERVAL 168 HOUR) AS n_late
FROM articles WHERE published_ts IS NOT NULL GROUP BY ALL
