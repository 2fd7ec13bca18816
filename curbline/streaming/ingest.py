"""Streaming ingestion, cleaning and enrichment of trips."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, when

from curbline.operators.cleaning import DEFAULT_RULES, CleaningRules, clean_trips
from curbline.operators.weather import attach_weather
from curbline.runtime.parallel import spread
from curbline.sinks.batch_tables import BatchTable
from curbline.sources.trip_csv import (
    LOADED,
    REJECTED,
    SKIPPED,
    TRIP_RECORD_SCHEMA,
    parse_trip_lines,
)
from curbline.streaming.runner import StreamJob, StreamRunner

# Statuses assigned to loaded trips after applying the cleaning rules.
CLEAN = "clean"
IMPLAUSIBLE = "implausible"


def ingest_trip_files(
    lines: DataFrame, runner: StreamRunner, rules: CleaningRules = DEFAULT_RULES
) -> StreamJob:
    """Write lines to ``delivered_lines``, partitioned by status; the result is per-file counts.

    The ``status=clean`` partition holds the clean trips and ``status=rejected`` is the quarantine.
    Each micro-batch populates all partitions in a single write, so they stay consistent.
    """
    output = runner.output
    table = BatchTable(
        output.spark, output.claim("delivered_lines"), TRIP_RECORD_SCHEMA, ["status"]
    )

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        status = col("status")
        final_status = when(status != LOADED, status).when(rules.is_clean(), CLEAN)
        parsed_df = parse_trip_lines(spread(batch_df))
        table.write(
            parsed_df.withColumn("status", final_status.otherwise(IMPLAUSIBLE)),
            batch_no,
        )

    query = runner.for_each_batch("delivered_lines", lines, process_batch)
    return StreamJob(query, lambda: count_lines_by_status(table.read()))


def count_lines_by_status(records: DataFrame) -> DataFrame:
    """Count skipped lines, rejected lines, loaded trips and clean trips per file."""
    status = col("status")
    return records.groupBy("file_name").agg(
        count_if(status == SKIPPED).alias("skipped_lines"),
        count_if(status == REJECTED).alias("rejected_lines"),
        count_if(status.isin(CLEAN, IMPLAUSIBLE)).alias("loaded_trips"),
        count_if(status == CLEAN).alias("clean_trips"),
    )


def enrich_trip_stream(
    trips: DataFrame,
    weather: DataFrame,
    runner: StreamRunner,
    rules: CleaningRules = DEFAULT_RULES,
) -> StreamJob:
    """Join clean trips with weather and append them to ``enriched_arrivals``.

    Missing weather data does not block the stream.
    """
    return runner.append(
        "enriched_arrivals", attach_weather(clean_trips(trips, rules), weather)
    )
