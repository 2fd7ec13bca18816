"""Bucketed Parquet tables that can be joined on the bucket key without a shuffle."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from curbline.runtime import filesystem


@dataclass(frozen=True)
class BucketedTable:
    """A table hashed on ``keys`` into ``count`` buckets, with one sorted file per bucket."""

    spark: SparkSession
    path: str
    keys: Sequence[str]
    count: int

    def write(self, df: DataFrame) -> None:
        """Write the DataFrame, overwriting any partial output from an interrupted write."""
        writer = df.repartition(self.count, *self.keys).write.bucketBy(
            self.count, *self.keys
        )
        with self._table_name() as name:
            writer.sortBy(*self.keys).saveAsTable(
                name, format="parquet", mode="overwrite", path=self._location()
            )

    def read(self, schema: StructType) -> DataFrame:
        """Read the table with its bucketing metadata available to the query planner."""
        keys = ", ".join(f"`{key}`" for key in self.keys)
        location = self._location().replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet "
                f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self.count} BUCKETS "
                f"LOCATION '{location}'"
            )
            return self.spark.table(name).select("*")

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark tracks bucketing only in its catalog. The table is external, so dropping it leaves
        the data files in place.
        """
        name = f"curbline_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _location(self) -> str:
        return filesystem.qualify_path(self.spark, self.path)
