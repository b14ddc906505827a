"""Readers and writers: input tables, API pages, CSV files, scratch space and the table store."""
