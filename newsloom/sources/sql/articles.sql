-- The first arrival of each id.
-- uses: received_articles
SELECT * FROM received_articles QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingest_seq) = 1
