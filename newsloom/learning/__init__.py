"""Models trained on the feed and on summaries labelled by editors."""
