-- uses: newest_revisions
SELECT id, ingest_seq, title, summary, news_site, updated_ts, first_fetched, last_fetched FROM newest_revisions
