"""Streaming versions of the batch jobs. Restart a job with the same output directory to resume."""
