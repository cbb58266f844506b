WITH compared AS (
    SELECT id, ingest_seq, fetched_at, row_number() OVER arrivals = 1 AS is_first, concat_ws(',',
        if(authors IS DISTINCT FROM lag(authors) OVER arrivals, 'authors', NULL),
        if(news_site IS DISTINCT FROM lag(news_site) OVER arrivals, 'news_site', NULL),
        if(published_at IS DISTINCT FROM lag(published_at) OVER arrivals, 'published_at', NULL),
        if(summary IS DISTINCT FROM lag(summary) OVER arrivals, 'summary', NULL),
        if(title IS DISTINCT FROM lag(title) OVER arrivals, 'title', NULL)) AS differences
    FROM feed_articles WINDOW arrivals AS (PARTITION BY id ORDER BY ingest_seq)
)
SELECT id, (row_number() OVER versions)::INT AS version_no, ingest_seq, fetched_at AS valid_from,
    lead(fetched_at) OVER versions AS valid_to, if(is_first, '', differences) AS changed
FROM compared WHERE is_first OR differences <> ''
WINDOW versions AS (PARTITION BY id ORDER BY ingest_seq)
