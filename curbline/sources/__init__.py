"""Readers for Parquet tables and for raw text files from vendors and weather stations."""
