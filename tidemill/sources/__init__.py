"""Data sources: stored tables, live feeds, and replays of stored feeds."""
