-- uses: explode_authors
SELECT *, count(*) OVER (PARTITION BY name_key) AS n_spellings,
    first_value(author_name) OVER (PARTITION BY name_key ORDER BY n_rows DESC, author_name) AS canonical_name
FROM (
    SELECT author_name, lower(trim(regexp_replace(author_name, '[\t-\r ]+', ' ', 'g'), ' ')) AS name_key,
        count(*) AS n_rows
    FROM explode_authors GROUP BY ALL
)
WHERE name_key <> ''
