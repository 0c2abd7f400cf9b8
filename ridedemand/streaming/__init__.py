"""Structured Streaming jobs and incremental merges into versioned tables."""
