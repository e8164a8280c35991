"""Readers and writers: parquet tables, adjacency text folders, rank-state and report text."""
