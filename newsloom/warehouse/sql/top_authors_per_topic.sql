-- uses: star_refresh
SELECT category, (row_number() OVER (PARTITION BY category ORDER BY news_count DESC, author_name))::INT AS rank_no,
    author_name, news_count, n_sites, news_count / sum(news_count) OVER (PARTITION BY category) AS share
FROM (
    SELECT category, author_name, sum(author_count)::BIGINT AS news_count, count(*) AS n_sites
    FROM star_refresh GROUP BY ALL
)
QUALIFY rank_no <= 10
