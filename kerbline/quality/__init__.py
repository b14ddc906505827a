"""Profiling, audits and repairs for raw inputs and loaded data."""
