"""Batch jobs. Each takes a SparkSession and paths, and publishes its outputs together."""
