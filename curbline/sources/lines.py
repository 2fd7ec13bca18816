"""Read text files as rows of ``file_name``, ``split_start``, ``place`` and ``raw_line``.

A location is a text file, a directory or a glob pattern, and ``file_name`` is relative to it.
Large files are read in parallel as input splits. ``split_start`` is the byte offset of a line's
split, and ``place`` is the 1-based line number within that split. Both come from a single scan.

A location ending in ``.parquet`` is an archive of numbered lines, with one split per file.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    min_by,
    regexp_replace,
    replace,
    url_decode,
    xxhash64,
)

from curbline.operators.joins import fits_broadcast, join_lookup
from curbline.runtime import filesystem
from curbline.runtime.workspace import materialize
from curbline.schemas import LINES
from curbline.sources.tables import stream_files

SPLIT_COLUMNS = ("file_name", "split_start")
POSITION_COLUMNS = (*SPLIT_COLUMNS, "place")


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read all lines from the files at ``location``, including blank lines."""
    if _is_archive(location):
        return _lines_from_archive(spark.read.schema(LINES).parquet(location), location)
    return _lines_from_text(
        spark.read.text(location, recursiveFileLookup=True), location
    )


def stream_lines(spark: SparkSession, location: str) -> DataFrame:
    """Stream lines from files as they arrive at ``location``."""
    if _is_archive(location):
        reader = spark.readStream.format("parquet").schema(LINES)
        return _lines_from_archive(stream_files(spark, reader, location), location)
    reader = spark.readStream.format("text").option("recursiveFileLookup", True)
    return _lines_from_text(stream_files(spark, reader, location), location)


def add_line_numbers(lines: DataFrame) -> DataFrame:
    """Add ``line_no``, the 1-based line number within each file.

    The input must be materialized and include the last line of each split.
    """
    window = Window.partitionBy("file_name").orderBy("split_start")
    split_offsets = (
        lines.groupBy(*SPLIT_COLUMNS)
        .agg(F.max("place").alias("lines"))
        .select(
            *SPLIT_COLUMNS, (F.sum("lines").over(window) - col("lines")).alias("shift")
        )
    )
    line_no = (col("place") + col("shift")).alias("line_no")
    return join_lookup(lines, split_offsets, SPLIT_COLUMNS).select(
        *lines.columns, line_no
    )


def is_header() -> Column:
    """Return a predicate that matches line 1 of each file."""
    return (col("split_start") == 0) & (col("place") == 1)


def first_lines(lines: DataFrame) -> DataFrame:
    """Return each file's lowest-numbered line, since archive numbering may not start at 1."""
    first_splits = lines.filter(col("split_start") == 0)
    return first_splits.groupBy("file_name").agg(
        min_by("raw_line", "place").alias("raw_line")
    )


def drop_headers(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Remove every line that matches its own file's header, including repeated headers."""
    join_keys = ["file_name", "raw_line"]
    headers = materialize(headers.select(*join_keys))
    if fits_broadcast(headers):
        return lines.join(broadcast(headers), join_keys, "left_anti")
    # Even large file sets have few distinct headers, so shuffle only the lines that match one.
    distinct_headers = headers.select("raw_line").distinct()
    candidate_headers = join_lookup(lines, distinct_headers, ["raw_line"], "left_semi")
    data_lines = join_lookup(lines, distinct_headers, ["raw_line"], "left_anti")
    return data_lines.unionByName(
        join_lookup(candidate_headers, headers, join_keys, "left_anti")
    )


def _is_archive(location: str) -> bool:
    return location.rstrip("/").endswith(".parquet")


def _lines_from_archive(archive_df: DataFrame, location: str) -> DataFrame:
    # A single-file archive may omit the file name, so default to the archive's name.
    filled_df = archive_df.fillna(
        {"file_name": location.rstrip("/").rpartition("/")[2]}
    )
    return filled_df.selectExpr(
        "file_name", "0L AS split_start", "line_no AS place", "raw_line"
    )


def _lines_from_text(text_df: DataFrame, location: str) -> DataFrame:
    path = col("_metadata.file_path")
    split_start = col("_metadata.file_block_start")
    root_pattern = (
        rf"^[^/]*(//[^/]*)?(/[^/]+){{{_root_depth(text_df.sparkSession, location)}}}/"
    )
    # Spark URL-encodes the path but leaves plus signs literal, so escape them before decoding.
    encoded_name = replace(regexp_replace(path, root_pattern, ""), lit("+"), lit("%2B"))
    return text_df.select(
        url_decode(encoded_name).alias("file_name"),
        split_start.alias("split_start"),
        _row_number_in_run(xxhash64(path, split_start)).alias("place"),
        col("value").alias("raw_line"),
    )


def _root_depth(spark: SparkSession, location: str) -> int:
    """Return the depth of the directory prefix shared by all possible files at ``location``."""
    glob_match = re.search(r"[^/]*[*?\[{\\].*", location)
    if glob_match:
        return filesystem.depth(spark, location[: glob_match.start()] or ".")
    return filesystem.depth(spark, location) - filesystem.is_file(spark, location)


def _row_number_in_run(key: Column) -> Column:
    """Number rows in read order, restarting at 1 whenever ``key`` changes."""

    @arrow_udf("long")
    def assign_row_numbers(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        last_key, offset = None, 0
        for keys in map(np.asarray, batches):
            indices = np.arange(len(keys))
            is_first = np.r_[keys[0] != last_key, keys[1:] != keys[:-1]]
            row_numbers = (
                indices
                + 1
                - np.maximum.accumulate(np.where(is_first, indices, -offset))
            )
            last_key, offset = keys[-1], row_numbers[-1]
            yield pa.array(row_numbers)

    # Mark the UDF nondeterministic so filters are not pushed down ahead of the row numbering.
    return assign_row_numbers.asNondeterministic()(key)
