-- uses: articles
SELECT r.news_site, n_received, count(ingest_seq) AS n_articles,
    count(ingest_seq) FILTER (coalesce(len(authors), 0) = 0) AS n_no_authors,
    count(ingest_seq) FILTER (coalesce(summary, '') = '') AS n_no_summary,
    count(ingest_seq) FILTER (published_ts IS NULL) AS n_bad_time,
    coalesce(sum(len(authors)), 0)::BIGINT AS n_curated,
    coalesce(sum(len([e FOR e IN authors IF e.name IS NOT NULL])) FILTER (r.news_site IS NOT NULL), 0)::BIGINT
        AS n_in_fact
FROM (SELECT news_site, count(*) AS n_received FROM feed_articles GROUP BY ALL) r
LEFT JOIN articles a ON a.news_site IS NOT DISTINCT FROM r.news_site
GROUP BY ALL
