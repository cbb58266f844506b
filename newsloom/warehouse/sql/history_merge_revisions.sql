-- uses: newest_revisions, summary_topics
SELECT id, ingest_seq, unnest(authors).name AS author_name, title, category, year(published_ts)::INT AS year,
    CASE WHEN first_fetched >= '2025-07-01' THEN 'inserted'
        WHEN fetched_at < '2025-07-01' THEN 'kept' ELSE 'updated' END AS change
FROM newest_revisions JOIN summary_topics ON text = coalesce(summary, '')
