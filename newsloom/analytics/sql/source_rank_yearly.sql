-- uses: articles
WITH counts AS (
    SELECT year(published_ts)::INT AS year, news_site, count(*) AS n_articles,
        count(DISTINCT published_ts::DATE)::INT AS active_days
    FROM articles WHERE news_site IS NOT NULL AND published_ts IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT year, news_site, n_articles, n_articles / sum(n_articles) OVER (PARTITION BY year) AS share, active_days,
        (rank() OVER (PARTITION BY year ORDER BY n_articles DESC))::INT AS year_rank
    FROM counts
)
SELECT r.*, earlier.year_rank - r.year_rank AS rank_gain
FROM ranked r LEFT JOIN ranked earlier ON earlier.news_site = r.news_site AND earlier.year = r.year - 1
