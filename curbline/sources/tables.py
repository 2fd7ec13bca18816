"""Readers for a data directory's tables, each a file or directory named ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from curbline import schemas
from curbline.runtime import filesystem

TABLE_SCHEMAS = {
    "trips": schemas.TRIPS,
    "trip_updates": schemas.TRIP_UPDATES,
    "weather": schemas.WEATHER,
    "landmarks": schemas.LANDMARKS,
    "zone_centers": schemas.ZONE_CENTERS,
}

# Limit the files per micro-batch so that an interruption during a backlog loses little progress.
FILES_PER_BATCH_SETTING = "spark.curbline.filesPerBatch"
DEFAULT_FILES_PER_BATCH = 10_000
# By default, Spark silently skips new files timestamped over a week before the latest file.
_MAX_FILE_AGE = "36500d"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table's existing files, followed by new files as they arrive."""
    reader = spark.readStream.format("parquet").schema(TABLE_SCHEMAS[name])
    return stream_files(spark, reader, table_path(data_dir, name))


def stream_files(spark: SparkSession, reader: DataStreamReader, path: str) -> DataFrame:
    """Stream from a directory, a glob pattern or a single file."""
    if filesystem.is_file(spark, path):
        # The file source rejects a plain file path but accepts a glob that matches only that file.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    files_per_batch = spark.conf.get(
        FILES_PER_BATCH_SETTING, str(DEFAULT_FILES_PER_BATCH)
    )
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    ).load(path)
