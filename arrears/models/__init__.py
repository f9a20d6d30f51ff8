"""Training sets, trainers, scoring and evaluation, all as Spark jobs."""
