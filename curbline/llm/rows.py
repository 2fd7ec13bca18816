"""Row keys, hashing, offsets and deduplication that do not rely on unique ids."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnull,
    lit,
    min_by,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from curbline.runtime.workspace import Scratch

_UNIFORM_HASH_BITS = 53


def document_key() -> Column:
    """Build a non-null key from a document's id and text hash that sorts by id, nulls last."""
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("text_hash")
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce("text", lit(""))


def pack_row() -> Column:
    """Pack all input columns into a ``row`` struct to avoid collisions with working columns."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Unpack the struct built by ``pack_row``, adding or overwriting ``columns`` by name."""
    row = col("row")
    for name, value in columns.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def row_hash(df: DataFrame, seed: int) -> Column:
    """Hash all columns to 64 bits. Spark cannot hash maps or variants, so they are cast to string."""
    values = []
    for name, dtype in df.dtypes:
        value = col("`" + name.replace("`", "``") + "`")
        is_unhashable = "map<" in dtype or "variant" in dtype
        values += [value.isNull(), value.cast("string") if is_unhashable else value]
    return xxhash64(lit(seed), *values)


def uniform_hash(seed: int, *values: Column | str) -> Column:
    """Hash the seed and values to a deterministic, uniformly distributed number in [0, 1)."""
    return (
        shiftrightunsigned(xxhash64(lit(seed), *values), 64 - _UNIFORM_HASH_BITS)
        / 2**_UNIFORM_HASH_BITS
    )


def with_offsets(
    df: DataFrame, order_by: Column, amount: Column, scratch: Scratch
) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``amount``, without moving all rows to one task."""
    partitioned = scratch.store(
        df.repartitionByRange(order_by).withColumn("range_no", spark_partition_id())
    )
    preceding_partitions = Window.orderBy("range_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_offsets = (
        partitioned.groupBy("range_no")
        .agg(F.sum(amount).alias("total"))
        .select(
            "range_no",
            zeroifnull(F.sum("total").over(preceding_partitions)).alias("start"),
        )
    )
    running_window = (
        Window.partitionBy("range_no")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = col("start") + F.sum(amount).over(running_window) - amount
    # Safe to broadcast: there is only one row per shuffle partition.
    joined = partitioned.join(broadcast(partition_offsets), "range_no")
    return joined.select(*df.columns, offset.alias("offset"))


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Deterministically keep one row per (id, text). Texts are not shuffled if ids are unique."""
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    ranked = docs.select(
        document_key().alias("key"), row_hash(docs, 0).alias("rank"), pack_row()
    )
    return unpack_row(ranked.groupBy("key").agg(min_by("row", "rank").alias("row")))
