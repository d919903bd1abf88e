"""Structured Streaming jobs: landed rows into bronze tables, and the change feed applied to
records, both restartable from a checkpoint and exactly-once towards their tables."""
