"""Batch jobs that take DataFrames, write tables and reports, and return the written outputs."""
