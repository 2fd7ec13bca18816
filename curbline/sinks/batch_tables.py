"""Parquet tables written in numbered batches that stay consistent if a job fails mid-write."""

import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from curbline.operators.versions import latest_per_key
from curbline.runtime import filesystem
from curbline.runtime.frames import create_small_df
from curbline.schemas import LONG, build_schema

# Number of batches between full snapshots of a keyed table. Limits the directories a read merges.
SNAPSHOT_INTERVAL = 32


class BatchTable:
    """A Parquet table with one directory per batch.

    A batch becomes visible once committed, and replaying it overwrites it. Concurrent writers are
    not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by

    def numbers(self, up_to: int | None = None) -> list[int]:
        """Return committed batch numbers in ascending order, optionally through ``up_to``."""
        markers = filesystem.glob(self.spark, f"{self.path}/batch_no=*/_SUCCESS")
        committed = (
            int(re.search(r"(\d+)/_SUCCESS$", marker)[1]) for marker in markers
        )
        return sorted(
            batch_no for batch_no in committed if up_to is None or batch_no <= up_to
        )

    def is_complete(self, batch_no: int) -> bool:
        """Check whether a batch is committed, without listing the other batches."""
        return filesystem.exists(
            self.spark, f"{self.path}/batch_no={batch_no}/_SUCCESS"
        )

    def write(self, rows: DataFrame, batch_no: int) -> None:
        """Write one batch, overwriting any previous attempt."""
        (
            rows.select(*self.schema.names)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .partitionBy(*self.partition_by)
            .parquet(f"{self.path}/batch_no={batch_no}")
        )

    def read(self, batch_numbers: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (default: all committed batches) with a ``batch_no`` column."""
        batch_numbers = self.numbers() if batch_numbers is None else batch_numbers
        schema = StructType([*self.schema.toNullable(), *build_schema(batch_no=LONG)])
        if not batch_numbers:
            return create_small_df(self.spark, [], schema)
        paths = [f"{self.path}/batch_no={batch_no}" for batch_no in batch_numbers]
        df = (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )
        return df.select(*schema.names)


class KeyedTable:
    """A merge-on-read table with one row per key.

    Upserts write only the changed rows, and reads keep the latest row per key by ``version``
    (batch order by default). Columns in ``summed`` are counters: an upsert increments them instead
    of replacing them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        version: Sequence[str] = ("batch_no",),
        summed: Sequence[str] = (),
    ):
        self.batches = BatchTable(spark, path, schema)
        self._resolve = partial(
            latest_per_key, keys=keys, version=version, summed=summed
        )

    def upsert(self, changes: DataFrame, batch_no: int) -> None:
        """Upsert ``changes``, which must contain at most one row per key."""
        if batch_no > 0 and batch_no % SNAPSHOT_INTERVAL == 0:
            existing_df = self.batches.read(self._live_batches(batch_no - 1))
            incoming_df = changes.selectExpr("*", f"{batch_no}L AS batch_no")
            changes = self._resolve(existing_df.unionByName(incoming_df))
        self.batches.write(changes, batch_no)

    def read(self, up_to: int | None = None) -> DataFrame:
        """Read the current table state, or its state as of batch ``up_to``."""
        batch_numbers = self._live_batches(up_to)
        df = self.batches.read(batch_numbers)
        if len(batch_numbers) > 1:
            df = self._resolve(df)
        return df.drop("batch_no")

    def _live_batches(self, up_to: int | None) -> list[int]:
        if up_to is not None:
            recent_batches = range(up_to - up_to % SNAPSHOT_INTERVAL, up_to + 1)
            if all(map(self.batches.is_complete, recent_batches)):
                return list(recent_batches)
        batch_numbers = self.batches.numbers(up_to)
        last_snapshot = max(
            (n for n in batch_numbers if n % SNAPSHOT_INTERVAL == 0), default=0
        )
        return [batch_no for batch_no in batch_numbers if batch_no >= last_snapshot]
