"""Structured Streaming jobs that update stored tables as API pages, files and feed observations arrive."""
