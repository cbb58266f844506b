"""Reports on topics, sources, authors, entities and keywords."""
