"""Data sources: the watchlist, the three providers and the JSON archive."""
