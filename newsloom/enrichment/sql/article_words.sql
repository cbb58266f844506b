-- Each article's distinct keywords in lower case, with their number of occurrences.
-- uses: articles, texts, text_keywords
SELECT id, ingest_seq, published_ts, word, count(*) AS tf
FROM articles JOIN texts USING (summary) JOIN text_keywords USING (text_no)
GROUP BY ALL
