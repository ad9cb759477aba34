"""Structured Streaming jobs: window counts, leaderboards, totals and exactly-once ingestion."""
