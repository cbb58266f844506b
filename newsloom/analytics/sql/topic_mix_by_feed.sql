-- uses: first_feed_items, summary_topics, parsed_times
SELECT *, n_items / sum(n_items) OVER (PARTITION BY type, year) AS share
FROM (
    SELECT type, year(instant)::INT AS year, category, count(*) AS n_items
    FROM first_feed_items
    JOIN summary_topics t ON t.text = coalesce(summary, '') LEFT JOIN parsed_times p ON p.text = published_at
    WHERE type IS NOT NULL GROUP BY ALL
)
