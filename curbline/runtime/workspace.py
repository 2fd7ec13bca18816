"""Storage for intermediate results that tolerates executor loss."""

import itertools
import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from curbline.runtime import filesystem
from curbline.runtime.session import bind_to_session, clone_session, temporary_settings

SHARED_DIR_SETTING = "spark.checkpoint.dir"

_MATERIALIZE_SETTINGS = {
    # Shuffle files are no longer needed once an intermediate table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Joins between intermediate tables rely on AQE to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
_MATERIALIZE_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
}
_BLOCK_BYTES = 32 * 1024 * 1024


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode can fall back to a temp dir."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {SHARED_DIR_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="curbline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def unique_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/curbline/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the shared directory to avoid rescanning its input downstream."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


class Scratch:
    """Scratch space that materializes a job's intermediate results as Parquet in shared storage.

    Use it as a context manager. Each instance has its own directory and deletes its intermediate
    tables on exit. ``block_bytes`` is the Parquet row group size, the smallest split a task reads.
    """

    def __init__(
        self, spark: SparkSession, prefix: str, block_bytes: int = _BLOCK_BYTES
    ):
        self.spark = spark
        self._format = {
            **_MATERIALIZE_WRITE_OPTIONS,
            "parquet.block.size": str(block_bytes),
        }
        self._folder = unique_shared_path(spark, prefix)
        self._writer = clone_session(spark, _MATERIALIZE_SETTINGS)
        self._numbers = itertools.count()

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        filesystem.remove(self.spark, f"{self._folder}/steps")

    def store(
        self, frame: DataFrame, settings: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Materialize ``frame`` with the given SQL ``settings``. The table is deleted on exit."""
        with temporary_settings(self._writer, settings or {}):
            return self._write(frame, "steps")

    def keep(self, frame: DataFrame) -> DataFrame:
        """Materialize ``frame`` as a job result that is retained after the context exits."""
        return self._write(frame, "results")

    def _write(self, frame: DataFrame, subdir: str) -> DataFrame:
        path = f"{self._folder}/{subdir}/{next(self._numbers)}"
        bind_to_session(frame, self._writer).write.options(**self._format).parquet(path)
        return self.spark.read.schema(frame.schema).parquet(path)


@contextmanager
def persisted(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` within the context. Lineage is kept, so lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
