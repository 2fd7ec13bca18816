"""Numeric column helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, lit


def is_finite(value: Column | str) -> Column:
    """Return true for a finite number and false for null, NaN or infinity."""
    return coalesce(F.abs(value) < float("inf"), lit(False))


def bin_index(value: Column, width: float) -> Column:
    """Return the bin index of ``value``. A power-of-two width keeps bin edges exact."""
    return floor(value / width).cast("int")


def has_multiple_values(value: Column | str) -> Column:
    """Aggregate: check whether a group has at least two distinct values.

    Checking for zero variance is unreliable, as merging partial aggregates can introduce
    floating-point error.
    """
    return F.min(value) < F.max(value)
