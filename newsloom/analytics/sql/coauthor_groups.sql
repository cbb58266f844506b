-- uses: articles
WITH RECURSIVE written AS MATERIALIZED (
    SELECT * FROM (SELECT ingest_seq, unnest(authors).name AS author_name FROM articles) WHERE author_name <> ''
), links AS MATERIALIZED (
    SELECT DISTINCT a.author_name AS source, b.author_name AS target FROM written a JOIN written b USING (ingest_seq)
), reached (author_name, group_name) USING KEY (author_name) AS (
    SELECT DISTINCT source, source FROM links
    UNION ALL
    SELECT target, min(news.group_name)
    FROM reached news JOIN links ON source = news.author_name JOIN recurring.reached known ON known.author_name = target
    WHERE news.group_name < known.group_name GROUP BY target
)
SELECT *, count(*) OVER (PARTITION BY group_name) AS group_size FROM reached
