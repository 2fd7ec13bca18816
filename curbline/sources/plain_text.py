"""Extract trips and weather from comma-separated text, with no quoting, schema or quarantine.

Intended for quick exploration of raw files. Only the required fields are parsed, so lines that the
CSV loader would reject for an error in another field are kept.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, concat, get, inline, left, lit, struct, trim

from curbline.functions.text import parse_decimal, parse_iso_time, split_on_commas
from curbline.runtime.parallel import spread
from curbline.runtime.workspace import materialize
from curbline.schemas import COORDINATES, TRIP_COLUMNS
from curbline.sources.lines import (
    drop_headers,
    first_lines,
    is_header,
    add_line_numbers,
)
from curbline.sources.weather_csv import SECOND_GAUGE, WeatherFields, add_source_row

_TEXT_COLUMNS = ("file_name", "raw_line")


def split_lines(lines: DataFrame) -> DataFrame:
    """Split each line into raw string ``fields``, dropping all occurrences of its file's header."""
    data_lines = drop_headers(lines.select(*_TEXT_COLUMNS), lines.filter(is_header()))
    return data_lines.select("file_name", split_on_commas("raw_line").alias("fields"))


def extract_trip_fields(lines: DataFrame) -> DataFrame:
    """Extract the id, pickup time truncated to the hour, coordinates and duration.

    Unparseable values become null.
    """
    date_and_hour = left(_trip_field("pickup_datetime"), lit(len("yyyy-MM-dd HH")))
    numeric_columns = (*COORDINATES, "trip_duration")
    trip = struct(
        _trip_field("id").alias("id"),
        parse_iso_time(concat(date_and_hour, lit(":00:00"))).alias("pickup_datetime"),
        *(
            parse_decimal(trim(_trip_field(name))).alias(name)
            for name in numeric_columns
        ),
    )
    data_lines = drop_headers(spread(lines.select(*_TEXT_COLUMNS)), first_lines(lines))
    # The generator blocks predicate pushdown, which would re-parse the line for each condition.
    return data_lines.select(split_on_commas("raw_line").alias("fields")).select(
        inline(array(trip))
    )


def extract_weather_fields(
    lines: DataFrame, fields: WeatherFields = SECOND_GAUGE
) -> DataFrame:
    """Extract the raw timestamp string and the three weather measures from each non-header line."""
    lines = materialize(lines)
    positions = fields.by_position(lines)
    data_lines = add_source_row(
        drop_headers(add_line_numbers(lines), first_lines(lines))
    )
    return data_lines.withColumn("fields", split_on_commas("raw_line")).select(
        "source_row",
        get("fields", positions.obs_hour).alias("obs_hour"),
        *positions.measures("fields"),
    )


def _trip_field(name: str) -> Column:
    return get("fields", TRIP_COLUMNS.index(name))
