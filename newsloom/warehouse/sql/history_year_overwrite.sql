-- uses: classified_bylines
SELECT year(published_ts)::INT AS year, category, count(*) AS n_rows, count(DISTINCT ingest_seq) AS n_articles,
    coalesce(year(published_ts) >= 2024, false) AS reloaded
FROM classified_bylines
WHERE fetched_at < '2025-07-01' OR year(published_ts) >= 2024
GROUP BY ALL
