"""Trip CSV parsing: each line is loaded as a typed trip, rejected with a reason, or skipped."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    get,
    inline,
    isnotnull,
    isnull,
    size,
    struct,
    trim,
    when,
)
from pyspark.sql.types import DataType, StructType

from curbline.functions.text import (
    blank_to_null,
    parse_decimal,
    parse_integer,
    parse_iso_time,
    split_csv,
)
from curbline.runtime.workspace import materialize
from curbline.schemas import (
    DOUBLE,
    LONG,
    STRING,
    TIME,
    TRIP_COLUMNS,
    TRIPS,
    build_schema,
)
from curbline.sources.lines import (
    POSITION_COLUMNS,
    SPLIT_COLUMNS,
    is_header,
    add_line_numbers,
)

SKIPPED = "skipped"
REJECTED = "rejected"
LOADED = "loaded"

TRIP_RECORD_SCHEMA = StructType(
    [
        *build_schema(file_name=STRING, split_start=LONG, place=LONG),
        *TRIPS,
        *build_schema(raw_line=STRING, reason=STRING, status=STRING),
    ]
)


def parse_trip_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into a record with its source position and ``status``.

    Headers and blank lines are ``skipped``. A line is ``rejected`` if it has no id, the wrong field
    count or a value that cannot be parsed as its column type; it retains its ``raw_line``, and
    ``reason`` identifies the first error. All other lines are ``loaded`` into the trip columns.
    """
    typed_df = with_trip_columns(lines.withColumn("fields", split_csv("raw_line")))
    is_skipped = is_header() | (trim("raw_line") == "")
    validated_df = typed_df.withColumn("reason", _first_parse_error()).withColumn(
        "status",
        when(is_skipped, SKIPPED).when(isnotnull("reason"), REJECTED).otherwise(LOADED),
    )
    return validated_df.select(
        *POSITION_COLUMNS,
        *_null_unless_status(LOADED, *TRIP_COLUMNS),
        *_null_unless_status(REJECTED, "raw_line", "reason"),
        "status",
    )


def with_trip_columns(df: DataFrame) -> DataFrame:
    """Parse ``fields`` by position into typed trip columns. Unparseable values become null."""
    return df.withColumns(
        {
            column.name: _parse_field(trim(get("fields", position)), column.dataType)
            for position, column in enumerate(TRIPS)
        }
    )


def loaded_trips(records: DataFrame) -> DataFrame:
    """Return the successfully parsed trips."""
    return records.filter(col("status") == LOADED).select(*TRIP_COLUMNS)


def rejected_lines(records: DataFrame) -> DataFrame:
    """Return rejected lines with line numbers for vendor reporting, scanning the records once."""
    # Keep rejected lines separate and collapse the rest of each split to its maximum position.
    reject = when(col("status") == REJECTED, struct("place", "raw_line", "reason"))
    aggregated_df = records.groupBy(*SPLIT_COLUMNS, reject.alias("reject")).agg(
        F.max("place").alias("place"), count("*").cast("int").alias("copies")
    )
    rejected_df = add_line_numbers(materialize(aggregated_df)).filter(
        isnotnull("reject")
    )
    exploded_rejects = inline(array_repeat("reject", col("copies")))
    return rejected_df.select("file_name", "line_no", exploded_rejects).drop("place")


def _parse_field(text: Column, data_type: DataType) -> Column:
    if data_type == STRING:
        return blank_to_null(text)
    if data_type == TIME:
        return parse_iso_time(text)
    if data_type == DOUBLE:
        return coalesce(parse_decimal(text), when(text == "NaN", float("nan")))
    return parse_integer(text, data_type)


def _first_parse_error() -> Column:
    error = when(size("fields") != len(TRIPS), "field_count").when(isnull("id"), "id")
    for position, name in enumerate(TRIP_COLUMNS):
        error = error.when(isnull(name) & (trim(get("fields", position)) != ""), name)
    return error


def _null_unless_status(status: str, *columns: str) -> list[Column]:
    has_status = col("status") == status
    return [when(has_status, col(name)).alias(name) for name in columns]
