"""End-to-end jobs: each takes a SparkSession and an input folder and returns a DataFrame."""
