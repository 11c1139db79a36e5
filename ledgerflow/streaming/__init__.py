"""Structured Streaming jobs: bronze ingestion, first-arrival deduplication
and daily totals with late-data handling. All write through checkpointed
file sinks, so a query stopped at any point resumes without loss or
duplicates."""
