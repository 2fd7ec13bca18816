"""Spark runtime utilities for sessions, shared storage, caching and concurrency."""
