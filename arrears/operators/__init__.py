"""Generic DataFrame operators: per-key aggregation, merges, ordering, sketches."""
