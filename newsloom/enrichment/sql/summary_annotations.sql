-- The five annotation columns of every summary, as the curated table spells them.
-- uses: summary_topics, summary_lists
SELECT text, coalesce(entity_company, 'None') AS entity_company, coalesce(entity_people, 'None') AS entity_people,
    coalesce(entity_place, 'None') AS entity_place, coalesce(key_words, 'None') AS key_words, category
FROM summary_topics LEFT JOIN summary_lists USING (text)
