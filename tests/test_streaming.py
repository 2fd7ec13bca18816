"""Streaming results match batch results across input splits and restarts."""

import os
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from curbline.operators.cleaning import clean_trips
from curbline.plans import streams
from curbline.sinks import batch_tables
from curbline.sinks.outputs import OutputFolder
from curbline.sources.lines import stream_lines
from curbline.sources.tables import FILES_PER_BATCH_SETTING, stream_table
from curbline.streaming.centers import track_pickup_centers
from curbline.streaming.ingest import ingest_trip_files
from curbline.streaming.monitors import track_duration_profile
from curbline.streaming.runner import StreamRunner
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    append_table_file,
    june_datetime,
    run_reference_sql_as_pandas,
    make_trip,
    unpack_lines,
)

# Query name -> (streaming tables, static tables).
INPUTS = {
    "stream_trip_csv_ingest": (["trip_lines"], []),
    "stream_clean_enrich": (["trips"], ["weather"]),
    "stream_trip_weather_match": (["trips", "weather"], []),
    "stream_rejection_monitor": (["trips"], []),
    "stream_hourly_zone_flows": (["trips"], ["zone_centers"]),
    "stream_duration_profiles": (["trips"], []),
    "stream_latest_trip_version": (["trip_updates"], []),
}


def shuffle_and_split_table(data_dir: str, table: str, num_splits: int) -> list:
    rows = pq.read_table(f"{data_dir}/{table}.parquet")
    shuffled_indices = np.random.default_rng(3).permutation(len(rows))
    return [
        rows.take(indices) for indices in np.array_split(shuffled_indices, num_splits)
    ]


def simulate_crash_before_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between batch write and commit."""
    (commits_dir,) = output_dir.glob("*_checkpoint/commits")
    last_batch_id = max(
        int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", INPUTS)
def test_stream_matches_batch_with_shuffled_input_and_restarts(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(batch_tables, "SNAPSHOT_INTERVAL", 2)
    streaming_tables, static_tables = INPUTS[name]
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    for table in static_tables:
        append_table_file(
            data_dir, table, *shuffle_and_split_table(awkward_dir, table, 1)
        )
    for split_index in range(3):
        for table in streaming_tables:
            append_table_file(
                data_dir,
                table,
                shuffle_and_split_table(awkward_dir, table, 3)[split_index],
            )
        if split_index:
            simulate_crash_before_commit(output_dir)
        result_df = getattr(streams, name)(spark, str(data_dir), output_dir)
    assert_matches_sql(result_df, name, awkward_dir)


@pytest.mark.parametrize("name", INPUTS)
def test_empty_source_returns_no_rows(spark, awkward_dir, tmp_path, name):
    streaming_tables, static_tables = INPUTS[name]
    for table in static_tables:
        append_table_file(
            tmp_path, table, *shuffle_and_split_table(awkward_dir, table, 1)
        )
    for table in streaming_tables:
        (tmp_path / f"{table}.parquet").mkdir()
    assert getattr(streams, name)(spark, str(tmp_path)).collect() == []


def test_late_weather_join_skips_ledger_partitions_before_snapshot(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_tables, "SNAPSHOT_INTERVAL", 1)
    (tmp_path / "weather.parquet").mkdir()
    for trip_id in ("first", "second"):
        append_table_file(tmp_path, "trips", [make_trip(id=trip_id)])
        streams.stream_trip_weather_match(spark, str(tmp_path), tmp_path / "output")
    for part_file in (tmp_path / "output" / "arrival_ledger" / "batch_no=0").glob(
        "part-*"
    ):
        part_file.write_text("made unreadable for this test")
    append_table_file(
        tmp_path, "weather", [{"source_row": 1, "obs_hour": "6/1/2016 12:00"}]
    )
    matched_df = streams.stream_trip_weather_match(
        spark, str(tmp_path), tmp_path / "output"
    )
    assert sorted(row.id for row in matched_df.collect()) == ["first", "second"]


def test_text_files_are_ingested_in_multiple_batches(
    spark, small_dir, tmp_path, configure
):
    configure(FILES_PER_BATCH_SETTING, 16)
    configure("spark.sql.files.maxPartitionBytes", 3000)
    unpack_lines(small_dir, "trip_lines", tmp_path / "inbox")
    lines_df = stream_lines(spark, str(tmp_path / "inbox"))
    counts_df = ingest_trip_files(
        lines_df, StreamRunner(OutputFolder(spark, tmp_path))
    ).finish()
    assert_matches_sql(counts_df, "stream_trip_csv_ingest", small_dir)
    records_df = spark.read.parquet(str(tmp_path / "delivered_lines"))
    quarantine_df = records_df.filter("status = 'rejected'").select(
        "file_name", "raw_line", "reason"
    )
    assert_matches_sql(quarantine_df, "trip_csv_rejects", small_dir)
    assert_rows_equal(
        records_df.filter("status = 'clean'"), clean_trips(records_df).collect()
    )


def test_late_file_with_old_modification_time_is_processed(spark, tmp_path):
    append_table_file(tmp_path, "trips", [make_trip()])
    (first_file,) = (tmp_path / "trips.parquet").iterdir()
    streams.stream_duration_profiles(spark, str(tmp_path), tmp_path / "output")
    append_table_file(tmp_path, "trips", [make_trip()])
    (late_file,) = set((tmp_path / "trips.parquet").iterdir()) - {first_file}
    os.utime(late_file, (june_datetime(1).timestamp(),) * 2)
    profile_df = streams.stream_duration_profiles(
        spark, str(tmp_path), tmp_path / "output"
    )
    assert profile_df.first().trip_count == 2


def test_stream_with_trigger_interval_keeps_running(spark, tmp_path):
    append_table_file(tmp_path, "trips", [make_trip()])
    runner = StreamRunner(OutputFolder(spark), interval="100 milliseconds")
    job = track_duration_profile(stream_table(spark, str(tmp_path), "trips"), runner)
    try:
        job.query.processAllAvailable()
        assert job.read().first().trip_count == 1
        append_table_file(tmp_path, "trips", [make_trip(), make_trip()])
        job.query.processAllAvailable()
        assert job.read().first().trip_count == 3
    finally:
        job.query.stop()


def test_scoring_resumes_with_saved_model(spark, awkward_dir, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    trips = pq.read_table(f"{awkward_dir}/trips.parquet")
    is_late = (trips["pickup_datetime"].to_pandas().dt.day > 26).to_numpy()
    append_table_file(
        data_dir, "weather", pq.read_table(f"{awkward_dir}/weather.parquet")
    )
    append_table_file(data_dir, "trips", trips.filter(~is_late))
    streams.stream_duration_scoring(spark, str(data_dir), output_dir)
    simulate_crash_before_commit(output_dir)
    append_table_file(data_dir, "trips", trips.filter(is_late))
    append_table_file(data_dir, "trips", [make_trip(trip_duration=20000)] * 50)
    hourly_metrics_df = streams.stream_duration_scoring(
        spark, str(data_dir), output_dir
    )

    features_pdf = run_reference_sql_as_pandas("trip_feature_table", awkward_dir)
    is_train = features_pdf.holdout == "train"
    features_pdf["prediction"] = brute_force.predict_least_squares(
        features_pdf, is_train, features_pdf.trip_duration
    )
    expected = features_pdf.loc[~is_train, ["id", "trip_duration", "prediction"]]
    predictions_df = spark.read.parquet(str(output_dir / "predictions"))
    assert_rows_equal(
        predictions_df.select(*expected.columns),
        expected.itertuples(index=False),
        rel=1e-7,
    )
    scored_pdf = predictions_df.toPandas().assign(
        mae=lambda pdf: (pdf.trip_duration - pdf.prediction).abs()
    )
    by_hour = scored_pdf.groupby(scored_pdf.pickup_datetime.dt.floor("h"))
    hourly_means = by_hour[["trip_duration", "prediction", "mae"]].mean()
    assert_rows_equal(
        hourly_metrics_df,
        pd.concat([by_hour.size(), hourly_means], axis=1).itertuples(),
    )


def test_online_centers_adapt_to_pickup_drift(spark, tmp_path):
    def make_pickups(count, lon, lat):
        return [make_trip(pickup_longitude=lon, pickup_latitude=lat)] * count

    def process_batch(trips):
        append_table_file(tmp_path, "trips", trips)
        stream_df = clean_trips(stream_table(spark, str(tmp_path), "trips"))
        runner = StreamRunner(OutputFolder(spark, tmp_path / "output"))
        return track_pickup_centers(stream_df, runner, half_life_trips=10).finish()

    assert process_batch([make_trip(trip_duration=1)]).collect() == []
    centers = [(-74.0, 40.7), (-73.9, 40.8), (-73.8, 40.65)]
    fitted_df = process_batch(
        [trip for center in centers for trip in make_pickups(20, *center)]
    )
    assert_rows_equal(
        fitted_df, [(i, *center, 20, 20.0) for i, center in enumerate(centers)]
    )
    expected = [
        (0, -73.99, 40.71, 30, 20.0),
        (1, *centers[1], 20, 10.0),
        (2, *centers[2], 20, 10.0),
    ]
    assert_rows_equal(process_batch(make_pickups(10, -73.98, 40.72)), expected)
    simulate_crash_before_commit(tmp_path / "output")
    assert_rows_equal(process_batch([make_trip(trip_duration=None)]), expected)

    shifted_centers = [(-74.02, 40.7), (-73.97, 40.72), centers[1]]
    shifted_trips = [
        trip for center in shifted_centers for trip in make_pickups(100, *center)
    ]
    process_batch(shifted_trips)
    assert_rows_equal(
        process_batch(shifted_trips).select("longitude", "latitude"), shifted_centers
    )


def test_online_centers_approximate_batch_fit(spark, small_dir, tmp_path, configure):
    configure(FILES_PER_BATCH_SETTING, 1)
    for split in shuffle_and_split_table(small_dir, "trips", 4):
        append_table_file(tmp_path, "trips", split)
    centers_pdf = streams.stream_online_pickup_centers(spark, str(tmp_path)).toPandas()
    points = brute_force.load_points(small_dir, "pickup")
    assert centers_pdf.trip_count.sum() == len(points)
    centers = centers_pdf[["longitude", "latitude"]].to_numpy()
    assert brute_force.next_iteration_cost_reduction(points, centers) < 0.05
