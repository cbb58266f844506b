-- uses: articles
WITH RECURSIVE headlines AS (
    SELECT news_site, published_ts, first_value(news_site) OVER same AS origin,
        first_value(published_ts) OVER same AS broke
    FROM articles WHERE news_site IS NOT NULL AND published_ts IS NOT NULL AND trim(title, ' ') <> ''
    WINDOW same AS (PARTITION BY trim(lower(title), ' ') ORDER BY published_ts, ingest_seq)
), edges AS MATERIALIZED (
    SELECT news_site AS source, origin AS target, count(*) AS weight,
        count(*) / sum(count(*)) OVER (PARTITION BY news_site) AS share
    FROM headlines WHERE news_site <> origin AND published_ts <= broke + INTERVAL 168 HOUR GROUP BY news_site, origin
), sites AS MATERIALIZED (
    SELECT news_site, count(*) OVER () AS n FROM articles WHERE news_site IS NOT NULL GROUP BY news_site
), scores (iteration, news_site, score) AS (
    SELECT 0, news_site, 1 / n FROM sites
    UNION ALL
    SELECT iteration + 1, news_site, 0.15 / n + 0.85 * (coalesce(received, 0)
        + (SELECT coalesce(sum(score), 0) FROM scores WHERE news_site NOT IN (SELECT source FROM edges)) / n)
    FROM scores JOIN sites USING (news_site)
    LEFT JOIN (SELECT target, sum(score * share) AS received FROM scores JOIN edges ON source = news_site GROUP BY ALL)
        ON target = news_site
    WHERE iteration < 20
)
SELECT news_site, (SELECT coalesce(sum(weight), 0) FROM edges WHERE target = news_site)::BIGINT AS n_followed, score
FROM scores WHERE iteration = 20
