"""Runnable jobs. Each job takes a SparkSession and the folder holding the input
tables, and returns its result as a DataFrame (writing files where the job's
purpose is to write them)."""
