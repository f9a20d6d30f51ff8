"""Column expressions: derived features and categorical encoding."""
