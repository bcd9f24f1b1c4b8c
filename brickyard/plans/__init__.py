"""Runnable jobs: each takes a SparkSession and a folder of stored tables and returns a DataFrame."""
