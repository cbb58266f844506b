-- uses: named_entities
SELECT month, label, (row_number() OVER (PARTITION BY month, label ORDER BY n_articles DESC, term))::INT AS rank_no,
    term, n_articles, n_sites
FROM (
    SELECT date_trunc('month', published_ts)::TIMESTAMP AS month, label, term,
        count(*) AS n_articles, count(DISTINCT news_site) AS n_sites
    FROM named_entities WHERE published_ts IS NOT NULL GROUP BY ALL
)
QUALIFY rank_no <= 10
