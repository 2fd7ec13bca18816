"""Deduplication of versioned records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    version: Sequence[str],
    summed: Sequence[str] = (),
) -> DataFrame:
    """Return the row with the highest ``version`` per key, totaling ``summed`` across versions.

    Unlike a ranking window, partial aggregation reduces hot keys before the shuffle.
    """
    value_columns = [name for name in rows.columns if name not in (*keys, *summed)]
    latest = rows.groupBy(*keys).agg(
        max_by(struct(*value_columns), struct(*version)).alias("latest"),
        *(F.sum(name).alias(name) for name in summed),
    )
    return latest.select(
        *(f"latest.{name}" if name in value_columns else name for name in rows.columns)
    )
