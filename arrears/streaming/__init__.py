"""Incremental jobs: Structured Streaming aggregations upserted into keyed tables."""
