-- Each article's distinct names of any label.
-- uses: articles, texts, text_mentions
SELECT id, ingest_seq, news_site, published_ts, fetched_at, term, label, count(*) AS n_mentions
FROM articles JOIN texts USING (summary) JOIN text_mentions USING (text_no)
GROUP BY ALL
