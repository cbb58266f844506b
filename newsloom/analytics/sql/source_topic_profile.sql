-- uses: classified_articles
SELECT *, n_articles / sum(n_articles) OVER (PARTITION BY news_site) AS site_share,
    site_share / (sum(n_articles) OVER (PARTITION BY category) / sum(n_articles) OVER ()) AS lift,
    row_number() OVER (PARTITION BY news_site ORDER BY n_articles DESC, category) = 1 AS is_main
FROM (SELECT news_site, category, count(*) AS n_articles FROM classified_articles GROUP BY ALL)
WHERE news_site IS NOT NULL AND category <> ''
