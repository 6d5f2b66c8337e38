"""Batch jobs: each takes a SparkSession and paths, runs operators and writes its outputs."""
