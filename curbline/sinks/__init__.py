"""Sinks for job outputs that are overwritten on rerun and tables that are written incrementally."""
