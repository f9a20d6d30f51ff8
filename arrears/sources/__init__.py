"""Readers and writers: typed tables, the mixed raw-record directory, result files."""
