-- uses: active_sources
SELECT news_site, site_id, count AS count_sources, (row_number() OVER (ORDER BY count DESC, news_site))::INT AS row_no
FROM (SELECT *, (row_number() OVER (ORDER BY news_site NULLS FIRST))::INT AS site_id FROM active_sources)
WHERE news_site IS NOT NULL
