"""Raw text files produce the same results as their lines archived in Parquet."""

import gzip
from pathlib import Path

import pandas as pd
import pytest

from curbline.jobs.loading import load_trips, load_weather
from curbline.operators.weather import first_reading_per_hour
from curbline.plans import deliveries, streams
from curbline.runtime.workspace import materialize
from curbline.sinks.outputs import OutputFolder
from curbline.sources.lines import add_line_numbers, read_lines
from curbline.sources.trip_csv import parse_trip_lines, rejected_lines
from curbline.sources.weather_csv import (
    WeatherFields,
    add_source_row,
    parse_weather_lines,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    june_datetime,
    get_query_plan,
    run_reference_sql_as_pandas,
    unpack_lines,
)


@pytest.fixture
def delivery(small_dir, tmp_path) -> Path:
    unpack_lines(small_dir, "trip_lines", tmp_path / "trip_lines")
    unpack_lines(small_dir, "weather_lines", tmp_path / "weather_lines")
    return tmp_path


def select_numbered_lines(lines_df):
    return add_line_numbers(materialize(lines_df)).select(
        "file_name", "line_no", "raw_line"
    )


def test_line_numbers_are_preserved_across_file_splits(
    spark, small_dir, delivery, configure
):
    lines_df = read_lines(spark, str(delivery / "trip_lines"))
    configure("spark.sql.files.maxPartitionBytes", 1500)
    configure("spark.sql.files.openCostInBytes", 1)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    archived_df = spark.read.parquet(f"{small_dir}/trip_lines.parquet").drop("line_id")
    assert_rows_equal(select_numbered_lines(lines_df), archived_df.collect())


@pytest.mark.usefixtures("no_broadcast")
def test_line_numbers_are_preserved_after_filter_and_shuffle(
    spark, small_dir, delivery
):
    archived_df, text_df = (
        read_lines(spark, path).filter("raw_line LIKE '%,2,%'")
        for path in (
            f"{small_dir}/trip_lines.parquet",
            str(delivery / "trip_lines" / "*.csv"),
        )
    )
    assert_rows_equal(
        select_numbered_lines(text_df), archived_df.drop("split_start").collect()
    )


def test_files_load_in_single_scan_without_changing_session_config(spark, delivery):
    original_conf = spark.conf.getAll
    plan = get_query_plan(
        parse_trip_lines(read_lines(spark, str(delivery / "trip_lines"))), "simple"
    )
    assert plan.count("Scan") == 1
    assert spark.conf.getAll == original_conf


def test_same_named_files_in_daily_partitions_use_their_own_headers(spark, tmp_path):
    for partition, text in (("day=1", "a\nb\na\n"), ("day=2", "b\na\n")):
        for table in ("trip_lines", "weather_lines"):
            (tmp_path / table / partition).mkdir(parents=True)
            (tmp_path / table / partition / "t.csv").write_text(text)
    fields_df = deliveries.trip_text_fields(spark, str(tmp_path))
    assert_rows_equal(fields_df, [("day=1/t.csv", 1, ["b"]), ("day=2/t.csv", 1, ["a"])])
    readings_df = parse_weather_lines(
        read_lines(spark, f"{tmp_path}/weather_lines/day=*/t.csv")
    )
    expected = [("day=1/t.csv", 2, "b"), ("day=2/t.csv", 2, "a")]
    assert_rows_equal(readings_df.select("file_name", "line_no", "obs_hour"), expected)
    counts_df = streams.stream_trip_csv_ingest(spark, str(tmp_path))
    assert_rows_equal(
        counts_df, [("day=1/t.csv", 1, 2, 0, 0), ("day=2/t.csv", 1, 1, 0, 0)]
    )


def test_rejected_lines_are_numbered_across_splits(
    spark, small_dir, delivery, configure
):
    configure("spark.sql.files.maxPartitionBytes", 1500)
    lines_df = read_lines(spark, str(delivery / "trip_lines"))
    rejected_pdf = rejected_lines(parse_trip_lines(lines_df)).toPandas()
    matched_pdf = rejected_pdf.merge(pd.read_parquet(f"{small_dir}/trip_lines.parquet"))
    assert (
        len(matched_pdf)
        == len(rejected_pdf)
        == len(run_reference_sql_as_pandas("trip_csv_rejects", small_dir))
    )


@pytest.mark.parametrize(
    "name", ["trip_csv_rejects", "trip_text_fields", "text_filter_join_run"]
)
def test_named_queries_read_text_file_directories(spark, small_dir, delivery, name):
    assert_matches_sql(getattr(deliveries, name)(spark, str(delivery)), name, small_dir)


def test_reads_gzip_file_with_special_characters_in_name_and_crlf(spark, tmp_path):
    file_name = "dépôt 1+2 100%.csv.gz"
    (tmp_path / file_name).write_bytes(gzip.compress("\ufeffhead\r\n\r\nlast".encode()))
    expected = [(file_name, 1, "head"), (file_name, 2, ""), (file_name, 3, "last")]
    assert_rows_equal(select_numbered_lines(read_lines(spark, str(tmp_path))), expected)


def test_load_trips_quarantines_rejected_lines(spark, small_dir, delivery):
    lines_df = read_lines(spark, str(delivery / "trip_lines"))
    output = OutputFolder(spark, delivery / "out")
    load_trips(lines_df.limit(30), output)
    assert_matches_sql(load_trips(lines_df, output), "trip_csv_load", small_dir)
    expected = run_reference_sql_as_pandas("trip_csv_rejects", small_dir)
    quarantine_pdf = pd.read_parquet(delivery / "out/trip_records/status=rejected")[
        expected.columns
    ]
    assert_rows_equal(
        quarantine_pdf.itertuples(index=False), expected.itertuples(index=False)
    )


def test_load_weather_preserves_source_order(spark, small_dir, delivery):
    readings_df = load_weather(
        read_lines(spark, str(delivery / "weather_lines")), OutputFolder(spark)
    )
    assert_matches_sql(readings_df.drop("file_name"), "weather_csv_load", small_dir)


def test_weather_deduplication_keeps_reading_from_first_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text("rain,hPa,C,time\n\n\n1,2,3,6/1/2016 8:00\n")
    (tmp_path / "b.csv").write_text("other header\n4,5,6,6/1/2016 8:00\n")
    positions = WeatherFields(obs_hour=3, temperature=2, pressure=1, precipitation=0)
    readings_df = add_source_row(
        parse_weather_lines(read_lines(spark, str(tmp_path)), positions)
    )
    assert_rows_equal(
        first_reading_per_hour(readings_df).drop("source_row"),
        [(june_datetime(1, 8), 3.0, 2.0, 1.0, 2)],
    )


def test_weather_fields_can_be_selected_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text('time,"rain, mm", hPa ,C\n6/1/2016 8:00,1,2,3\n')
    fields = WeatherFields(temperature="C", pressure="hPa", precipitation="rain, mm")
    lines_df = read_lines(spark, str(tmp_path))
    expected = ("a.csv", 2, "6/1/2016 8:00", june_datetime(1, 8), 3.0, 2.0, 1.0)
    assert_rows_equal(parse_weather_lines(lines_df, fields), [expected])
    with pytest.raises(ValueError, match="no column"):
        parse_weather_lines(lines_df, WeatherFields(temperature="F"))
    (tmp_path / "b.csv").write_text("another header\n")
    with pytest.raises(ValueError, match="one header"):
        parse_weather_lines(read_lines(spark, str(tmp_path)), fields)
