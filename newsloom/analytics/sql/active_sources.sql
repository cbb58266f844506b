-- uses: explode_authors
SELECT news_site, count(*) AS count, (row_number() OVER (ORDER BY count(*) DESC, news_site NULLS FIRST))::INT AS row_no
FROM explode_authors GROUP BY news_site
