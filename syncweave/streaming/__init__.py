"""Structured Streaming jobs: per-batch deltas, commit markers and compaction."""
