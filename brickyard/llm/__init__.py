"""Operators that prepare text for training language models: counting, filtering, deduplicating and sharding documents."""
