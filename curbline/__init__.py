"""Taxi trip analytics on Apache Spark: cleaning, weather, zones, flows and duration models."""

__version__ = "0.1.0"
