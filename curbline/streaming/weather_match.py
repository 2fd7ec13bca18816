"""Incremental join of a trip stream with a stream of weather readings.

A reading for any hour can arrive arbitrarily late, so trips can never be evicted. A stream-stream
join would hold all trips in its state store, with the busiest hour as a hot key. Instead, both
sides are appended to Parquet tables, and each micro-batch joins the new rows on one side with the
stored rows on the other. Trips are not shuffled as long as the readings can be broadcast.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from curbline.operators.hourly import with_pickup_hour
from curbline.operators.joins import join_lookup
from curbline.operators.weather import hourly_readings
from curbline.runtime.parallel import run_concurrently
from curbline.schemas import WEATHER_MEASURES
from curbline.sinks.batch_tables import BatchTable, KeyedTable
from curbline.sinks.outputs import OutputFolder
from curbline.streaming.runner import StreamJob, StreamRunner

_TRIP_COLUMNS = ("id", "pickup_datetime", "trip_duration")
_READING_COLUMNS = ("source_row", *WEATHER_MEASURES)


def match_trips_with_weather(
    clean_trips: DataFrame, weather: DataFrame, runner: StreamRunner
) -> StreamJob:
    """Join trips to readings on pickup hour, appending each match to ``weather_matches`` once."""
    trips = with_pickup_hour(clean_trips.select(*_TRIP_COLUMNS)).withColumn(
        "is_trip", lit(True)
    )
    readings = hourly_readings(weather).withColumn("is_trip", lit(False))
    events = trips.unionByName(readings, allowMissingColumns=True)
    matcher = _WeatherMatcher(events, runner.output)
    query = runner.for_each_batch("weather_matches", events, matcher.take_in)
    return StreamJob(query, lambda: matcher.matches.read().drop("batch_no"))


class _WeatherMatcher:
    """Stores trips, matches and a small index (``ledger``) of each batch's readings and trip hours.

    The index is a keyed table, so a batch reads only its latest snapshot and subsequent deltas.
    """

    def __init__(self, events: DataFrame, output: OutputFolder):
        def make_table(name: str, df: DataFrame) -> BatchTable:
            return BatchTable(output.spark, output.claim(name), df.schema)

        self.trips = make_table("arrived_trips", _select_trips(events))
        entries = _build_index_entries(events, 0)
        self.ledger = KeyedTable(
            output.spark,
            output.claim("arrival_ledger"),
            entries.schema,
            entries.columns,
        )
        self.matches = make_table(
            "weather_matches", events.select(*_TRIP_COLUMNS, *_READING_COLUMNS)
        )

    def take_in(self, batch_df: DataFrame, batch_no: int) -> None:
        """Store a micro-batch and write the matches that involve a new trip or reading."""
        writes = [
            partial(self.trips.write, _select_trips(batch_df), batch_no),
            partial(
                self.ledger.upsert,
                _build_index_entries(batch_df, batch_no).distinct(),
                batch_no,
            ),
        ]
        run_concurrently(batch_df.sparkSession, writes)
        index_df = self.ledger.read(up_to=batch_no)
        pairs = self._pairs([batch_no], index_df)
        if batch_no > 0:
            new_entries = index_df.filter(col("arrival") == batch_no)
            if prior_batches := _find_matching_batches(
                index_df, _select_readings(new_entries)
            ) - {batch_no}:
                pairs = pairs.unionByName(
                    self._pairs(sorted(prior_batches), new_entries)
                )
        self.matches.write(pairs, batch_no)

    def _pairs(self, trip_batches: list[int], index_df: DataFrame) -> DataFrame:
        trips = self.trips.read(trip_batches)
        return join_lookup(trips, _select_readings(index_df), ["pickup_hour"], "inner")


def _build_index_entries(df: DataFrame, batch_no: int) -> DataFrame:
    return df.drop(*_TRIP_COLUMNS).withColumn("arrival", lit(batch_no).cast("long"))


def _select_trips(df: DataFrame) -> DataFrame:
    return df.filter(col("is_trip")).select("pickup_hour", *_TRIP_COLUMNS)


def _select_readings(df: DataFrame) -> DataFrame:
    return df.filter(~col("is_trip")).select("pickup_hour", *_READING_COLUMNS)


def _find_matching_batches(index_df: DataFrame, readings: DataFrame) -> set[int]:
    """Return the IDs of batches with trips in the readings' hours, so the rest can be skipped."""
    trip_hours = index_df.filter(col("is_trip")).join(
        readings, "pickup_hour", "left_semi"
    )
    return {row.arrival for row in trip_hours.select("arrival").distinct().collect()}
