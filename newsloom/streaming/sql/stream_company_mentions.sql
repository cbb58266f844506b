-- uses: article_names
SELECT window_start, term, count(*) AS n_articles
FROM (
    SELECT (fetched_at::DATE - unnest(range(7))::INT)::TIMESTAMP AS window_start, term
    FROM article_names WHERE label = 'ORG'
)
GROUP BY window_start, term HAVING n_articles >= 3
