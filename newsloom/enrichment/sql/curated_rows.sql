-- One row per article and authors entry, with all annotations.
-- uses: articles, summary_annotations
SELECT *, unnest(authors).name AS author_name, year(published_ts)::INT AS year
FROM articles JOIN summary_annotations ON text = coalesce(summary, '')
