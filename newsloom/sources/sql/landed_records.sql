-- The landed lines that hold one JSON object, decoded.
SELECT line_id, line, unnest(from_json(line,
    '{"id": "BIGINT", "title": "VARCHAR", "summary": "VARCHAR", "news_site": "VARCHAR", "published_at": "VARCHAR",
      "updated_at": "VARCHAR", "authors": [{"name": "VARCHAR"}], "type": "VARCHAR"}'))
FROM landing_lines
WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END
