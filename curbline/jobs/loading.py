"""Ingest raw files into the enriched trip table, quarantining bad lines and unmatched trips."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from curbline.operators.weather import attach_weather
from curbline.runtime.parallel import spread
from curbline.schemas import WEATHER_MEASURES
from curbline.sinks.outputs import OutputFolder
from curbline.sources.trip_csv import loaded_trips, parse_trip_lines, rejected_lines
from curbline.sources.weather_csv import MAIN_GAUGE, WeatherFields, parse_weather_lines

logger = logging.getLogger(__name__)

_QUARANTINE_MESSAGE = "%d trips without weather are set aside in %s"


class MissingWeatherError(ValueError):
    """Raised when weather is required but some cleaned trips have no matching reading."""


class EnrichmentResult(NamedTuple):
    """All cleaned trips, split into enriched and quarantined rows."""

    enriched: DataFrame
    set_aside: DataFrame


def load_trips(lines: DataFrame, output: OutputFolder) -> DataFrame:
    """Write ``trip_records`` and return the typed trips.

    The input is parsed once. The ``status=loaded`` partition holds the typed trips, and
    ``status=rejected`` holds quarantined lines with their file name, position and rejection reason.
    ``rejected_lines`` converts those positions to line numbers without rereading the input.
    """
    records = parse_trip_lines(spread(lines))
    return loaded_trips(output.table("trip_records", records, partition_by=["status"]))


def write_rejected_lines(lines: DataFrame, output: OutputFolder) -> DataFrame:
    """Write only the ``rejected_lines`` table, without loading the valid trips."""
    return output.table(
        "rejected_lines", rejected_lines(parse_trip_lines(spread(lines)))
    )


def load_weather(
    lines: DataFrame, output: OutputFolder, fields: WeatherFields = MAIN_GAUGE
) -> DataFrame:
    """Parse the weather lines and write the typed ``weather_readings`` table."""
    return output.table("weather_readings", parse_weather_lines(lines, fields))


def enrich_trips(
    cleaned: DataFrame,
    weather: DataFrame,
    output: OutputFolder,
    require_weather: bool = False,
) -> EnrichmentResult:
    """Join trips with weather and write ``enriched_trips`` in one pass.

    Unmatched trips are quarantined in the ``has_weather=false`` partition. If ``require_weather``
    is set, an initial pass writes them to ``trips_without_weather`` and, if there are any, raises
    ``MissingWeatherError`` before the enriched table is modified.
    """
    joined = attach_weather(cleaned, weather)
    has_weather = col("has_weather")

    def filter_unmatched(trips: DataFrame) -> DataFrame:
        return trips.filter(~has_weather).drop("has_weather", *WEATHER_MEASURES)

    if require_weather:
        if unmatched_count := output.table(
            "trips_without_weather", filter_unmatched(joined)
        ).count():
            raise MissingWeatherError(
                _QUARANTINE_MESSAGE % (unmatched_count, output.root)
            )
    stored = output.table("enriched_trips", joined, partition_by=["has_weather"])
    if unmatched_count := filter_unmatched(stored).count():
        logger.warning(_QUARANTINE_MESSAGE, unmatched_count, output.root)
    return EnrichmentResult(
        stored.filter(has_weather).drop("has_weather"), filter_unmatched(stored)
    )
