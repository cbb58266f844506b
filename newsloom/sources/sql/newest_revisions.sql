-- The newest revision of each id.
-- uses: received_articles
SELECT *, min(fetched_at) OVER (PARTITION BY id) AS first_fetched,
    max(fetched_at) OVER (PARTITION BY id) AS last_fetched
FROM received_articles
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_ts DESC NULLS LAST, ingest_seq DESC) = 1
