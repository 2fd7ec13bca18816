"""Joins between a large, possibly skewed fact table and a lookup table of unknown size."""

from collections.abc import Iterator, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

BROADCAST_LIMIT_CONFIG_KEY = "spark.curbline.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# Keys with at least this share of the rows are salted, so at most 1,000 keys are replicated.
HOT_KEY_SHARE = 0.001
# Salted keys are hash-partitioned, so using several salts per task evens out the load.
SALTS_PER_TASK = 4
# Streaming joins replicate the entire lookup table, so they use fewer salts.
STREAM_TASKS = 8
SALT_COLUMN = "_salt"

# Approximate size per value in a broadcast hash table. Strings add their byte length to this.
_NUMERIC_SIZE_BYTES = 16
_STRING_SIZE_BYTES = 64

LookupJoinType = Literal["inner", "left", "left_semi", "left_anti"]


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: LookupJoinType = "left",
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Use a broadcast join if ``lookup`` is small enough, or a salted shuffle join otherwise."""
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), list(keys), how)
    return salted_join(facts, lookup, keys, how, salt_by)


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to avoid a shuffle if ``lookup`` fits within the broadcast limit."""
    return broadcast(lookup) if fits_broadcast(lookup) else lookup


def fits_broadcast(lookup: DataFrame) -> bool:
    """Return whether the estimated size of ``lookup`` is within the session's broadcast limit.

    Maps and non-numeric arrays are not supported.
    """
    limit_bytes = lookup.sparkSession.conf.get(
        BROADCAST_LIMIT_CONFIG_KEY, str(DEFAULT_BROADCAST_LIMIT)
    )
    row_size_expr = " + ".join(_column_size_exprs(lookup.schema))
    ((size_bytes,),) = lookup.selectExpr(f"ifnull(sum({row_size_expr}), 0)").collect()
    return size_bytes <= int(limit_bytes)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: LookupJoinType = "left",
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Run a shuffle join that salts hot keys and replicates their lookup rows for each salt.

    Hot keys are detected in one scan of the join keys. A stream cannot be scanned in advance, so
    all its keys are treated as hot. The salt hashes the ``salt_by`` columns (default: all columns).
    """
    if facts.isStreaming:
        salting = Salting(keys, STREAM_TASKS, hot_keys=None)
    else:
        num_partitions = int(
            facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        salting = Salting.of(facts, keys, num_partitions)
    salted_facts = salting.spread(facts, salt_by)
    return salted_facts.join(salting.repeat(lookup), [*keys, SALT_COLUMN], how).drop(
        SALT_COLUMN
    )


class Salting(NamedTuple):
    """Salting settings for a skewed join. ``hot_keys`` holds key hashes; None salts all keys."""

    keys: Sequence[str]
    tasks: int
    hot_keys: list[int] | None

    @classmethod
    def of(cls, facts: DataFrame, keys: Sequence[str], num_tasks: int) -> "Salting":
        """Detect hot keys in one scan of the join key columns."""
        key_hashes = facts.select(xxhash64(*keys).alias("key"))
        return cls(
            keys, num_tasks, key_hashes.freqItems(["key"], HOT_KEY_SHARE).first()[0]
        )

    def spread(self, facts: DataFrame, salt_by: Sequence[str] = ()) -> DataFrame:
        """Assign each fact row a salt from its key's salt range."""
        # The partition ID spreads exact duplicates and, unlike a random number, is stable on retry.
        row_hash = F.hash(spark_partition_id(), *(salt_by or facts.columns))
        return facts.withColumn(SALT_COLUMN, pmod(row_hash, self._salts()))

    def repeat(self, lookup: DataFrame) -> DataFrame:
        """Replicate each lookup row once per salt in its key's salt range."""
        return lookup.withColumn(
            SALT_COLUMN, explode(sequence(lit(0), self._salts() - 1))
        )

    def _salts(self) -> Column:
        salt_all_keys = self.hot_keys is None
        is_hot_key = (
            lit(True) if salt_all_keys else xxhash64(*self.keys).isin(self.hot_keys)
        )
        return when(is_hot_key, SALTS_PER_TASK * self.tasks).otherwise(1)


def _column_size_exprs(schema: StructType, prefix: str = "") -> Iterator[str]:
    for field in schema:
        name = f"{prefix}`{field.name}`"
        if isinstance(field.dataType, StructType):
            yield from _column_size_exprs(field.dataType, f"{name}.")
        elif isinstance(field.dataType, StringType | BinaryType):
            yield f"{_STRING_SIZE_BYTES}L + ifnull(octet_length({name}), 0)"
        elif isinstance(getattr(field.dataType, "elementType", None), NumericType):
            yield f"{_NUMERIC_SIZE_BYTES}L * (1 + ifnull(array_size({name}), 0))"
        elif isinstance(field.dataType, ArrayType | MapType):
            raise TypeError(f"The size of the collection {name} cannot be measured")
        else:
            yield f"{_NUMERIC_SIZE_BYTES}L"
