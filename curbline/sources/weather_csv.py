"""Weather CSV parsing. Column names vary by station, so fields are read by position by default."""

import csv
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import get, lit, nullif, struct, trim

from curbline.functions.text import parse_decimal, parse_month_first_time, split_csv
from curbline.runtime.workspace import materialize
from curbline.schemas import WEATHER_MEASURES
from curbline.sources.lines import drop_headers, first_lines, add_line_numbers


class WeatherFields(NamedTuple):
    """Column mapping for the timestamp and measures, each a 0-based position or a header name."""

    obs_hour: int | str = 0
    temperature: int | str = 1
    pressure: int | str = 5
    precipitation: int | str = 10

    def by_position(self, lines: DataFrame) -> "WeatherFields":
        """Resolve header names to positions. If names are used, all files must share one header."""
        required_names = {field for field in self if isinstance(field, str)}
        if not required_names:
            return self
        headers = first_lines(lines).select("raw_line").distinct().take(2)
        if len(headers) != 1:
            raise ValueError(
                "Picking weather fields by name needs one header for all files"
            )
        names = [name.strip() for name in next(csv.reader([headers[0].raw_line]))]
        if missing := required_names.difference(names):
            raise ValueError(f"The weather header has no column {sorted(missing)}")
        return WeatherFields(
            *(
                names.index(field) if field in required_names else field
                for field in self
            )
        )

    def measures(self, fields: Column | str) -> list[Column]:
        """Parse the three measures. Missing, non-numeric and non-finite values become null."""
        return [
            parse_decimal(trim(get(fields, getattr(self, name)))).alias(name)
            for name in WEATHER_MEASURES
        ]


MAIN_GAUGE = WeatherFields()
SECOND_GAUGE = WeatherFields(precipitation=11)


def parse_weather_lines(
    lines: DataFrame, fields: WeatherFields = MAIN_GAUGE
) -> DataFrame:
    """Parse each non-blank, non-header line into a reading with its file name and line number.

    ``obs_hour`` is the raw timestamp string, used as the join key with trips. ``obs_time`` is the
    parsed timestamp, used for reports and charts.
    """
    lines = materialize(lines)
    positions = fields.by_position(lines)
    data_lines = drop_headers(add_line_numbers(lines), first_lines(lines)).filter(
        trim("raw_line") != ""
    )
    raw_timestamp = get("fields", positions.obs_hour)
    return data_lines.withColumn("fields", split_csv("raw_line")).select(
        "file_name",
        "line_no",
        nullif(raw_timestamp, lit("")).alias("obs_hour"),
        parse_month_first_time(trim(raw_timestamp)).alias("obs_time"),
        *positions.measures("fields"),
    )


def add_source_row(readings: DataFrame) -> DataFrame:
    """Add ``source_row``, the sort key that orders readings within the same hour."""
    return readings.withColumn("source_row", struct("file_name", "line_no"))
