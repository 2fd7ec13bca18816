"""Output directory management and writers for job results."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession

from curbline.runtime import filesystem
from curbline.runtime.workspace import unique_shared_path

logger = logging.getLogger(__name__)

OUTPUT_ROOT_SETTING = "spark.curbline.outputRoot"


class OutputFolder:
    """Named job outputs under a single root directory.

    ``root`` defaults to the session config, falling back to a new shared directory. Writing the
    same name again overwrites that output, so an interrupted job can be rerun. The root itself is
    never cleared, and existing paths that the library did not create are never overwritten.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        root = root or spark.conf.get(OUTPUT_ROOT_SETTING, None)
        self.root = (
            str(root).rstrip("/") if root else unique_shared_path(spark, "output")
        )
        if not root:
            logger.warning(
                "%s is not set; writing to %s", OUTPUT_ROOT_SETTING, self.root
            )

    def claim(self, name: str) -> str:
        """Reserve an output path with an ownership marker before writing, and return the path."""
        path = f"{self.root}/{name}"
        marker = f"{self.root}/_outputs/{name}"
        if not filesystem.exists(self.spark, marker):
            if filesystem.exists(self.spark, path):
                raise FileExistsError(
                    f"{path} is not an earlier output; choose another folder"
                )
            filesystem.touch(self.spark, marker)
        return path

    def table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table of any size and return a DataFrame that reads it back."""
        path = self.claim(name)
        _overwrite_writer(df).partitionBy(*partition_by).parquet(path)
        return (
            self.spark.read.schema(df.schema).parquet(path).to(df.schema.toNullable())
        )

    def sheet(
        self,
        name: str,
        summary: DataFrame,
        order_by: Sequence[str],
        split_by: Sequence[str] = (),
    ) -> None:
        """Write a summary as sorted CSV with a header, one file per ``split_by`` partition."""
        sorted_df = summary.coalesce(1).sortWithinPartitions(*split_by, *order_by)
        _overwrite_writer(sorted_df).partitionBy(*split_by).csv(
            self.claim(name),
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )

    def report(
        self,
        name: str,
        summary: DataFrame,
        text: Column | str,
        order_by: Sequence[str] = (),
    ) -> None:
        """Write a summary as one human-readable text file, rendering each row with ``text``."""
        df = summary.coalesce(1)
        if order_by:
            df = df.sortWithinPartitions(*order_by)
        _overwrite_writer(df.select(text)).text(self.claim(name))


def _overwrite_writer(df: DataFrame) -> DataFrameWriter:
    # Static mode also removes stale partitions that this run does not produce.
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")
