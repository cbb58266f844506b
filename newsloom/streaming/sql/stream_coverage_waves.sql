-- uses: article_names
WITH gaps AS (
    SELECT *,
        published_ts > lag(published_ts) OVER (PARTITION BY term ORDER BY published_ts) + INTERVAL 24 HOUR AS opens
    FROM article_names WHERE label = 'ORG' AND published_ts IS NOT NULL
)
SELECT term, min(published_ts) AS first_published, max(published_ts) AS last_published,
    count(*) AS n_articles, sum(n_mentions)::BIGINT AS n_mentions
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY term ORDER BY published_ts) AS wave FROM gaps)
GROUP BY term, wave
