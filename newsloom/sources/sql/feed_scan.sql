-- uses: feed_items
SELECT * EXCLUDE (authors), len(authors)::INT AS n_authors FROM feed_items
