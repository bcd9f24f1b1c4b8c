"""Structured Streaming jobs: micro-batch upserts into versioned tables, running counts, stateful outcomes."""
