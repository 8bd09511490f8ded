"""Readers that turn stored extracts into bronze DataFrames."""
