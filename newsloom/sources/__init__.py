"""Article sources: remote feeds, recorded responses and the JSON Lines landing folder."""
