-- uses: star_refresh
SELECT author_name, news_site, category, coalesce(sum(author_count), 0)::BIGINT AS news_count,
    count(DISTINCT author_id) AS n_authors, count(DISTINCT site_id) AS n_sites
FROM star_refresh GROUP BY CUBE (author_name, news_site, category)
