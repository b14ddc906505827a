"""Batch jobs that modify stored tables: loads, merges, exports and publishing."""
