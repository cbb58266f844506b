"""Entity extraction, keyword extraction and topic classification for article summaries."""
