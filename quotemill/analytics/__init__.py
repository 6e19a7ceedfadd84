"""Market analytics on the current bars, profiles and statements from `quotemill.models.current`."""
