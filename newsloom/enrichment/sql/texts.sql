-- Every distinct non-empty summary in the inputs, numbered and split into tokens.
-- uses: feed_items, landed_records
SELECT row_number() OVER (ORDER BY summary) AS text_no, summary,
    regexp_extract_all(summary, '[\pL\pN]+|[^\t-\r ]') AS tokens
FROM (
    SELECT summary FROM feed_articles
    UNION SELECT summary FROM feed_items
    UNION SELECT summary FROM landed_records
    UNION SELECT summary FROM annotated_summaries
)
WHERE summary <> ''
