-- uses: articles, summary_lists
SELECT id, coalesce(entity_company, '') AS entity_company, coalesce(entity_people, '') AS entity_people,
    coalesce(entity_place, '') AS entity_place
FROM articles LEFT JOIN summary_lists ON text = summary
