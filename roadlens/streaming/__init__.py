"""Structured Streaming jobs: incremental counts, de-duplication, arrival
statistics and an incrementally maintained city-day table."""
