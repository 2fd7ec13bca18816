"""End-to-end tests for the analysis job and CLI, from raw text files to reports."""

import re
from pathlib import Path

import pandas as pd
import pytest

from curbline.cli import main
from curbline.jobs.analysis import AnalysisSettings, analyze
from curbline.jobs.loading import MissingWeatherError
from curbline.plans.catalog import discover_queries
from curbline.plans.deliveries import trip_analysis_run
from curbline.sinks.outputs import OutputFolder
from tests.support import (
    assert_matches_sql,
    append_table_file,
    run_reference_sql_as_pandas,
    run_reference_sql,
    read_report_lines,
    unpack_lines,
)


def read_report_dict(report_dir, separator):
    return dict(line.split(separator) for line in read_report_lines(report_dir))


def test_analysis_runs_from_text_files_and_reruns_from_archive(
    spark, small_dir, tmp_path, capsys
):
    output_dir = tmp_path / "output"
    loaded_dir = tmp_path / "loaded"
    unpack_lines(small_dir, "trip_lines", tmp_path / "trips")
    unpack_lines(small_dir, "weather_lines", tmp_path / "weather")
    append_table_file(
        loaded_dir, "trips", run_reference_sql("trip_csv_load", small_dir)
    )
    readings = run_reference_sql("weather_csv_load", small_dir)
    append_table_file(
        loaded_dir, "weather", readings.rename_columns({"line_no": "source_row"})
    )
    enriched = run_reference_sql("trips_weather_enrich", loaded_dir)
    append_table_file(tmp_path / "enriched", "trips", enriched.select(range(11)))

    path_args = [
        f"--trips={tmp_path}/trips",
        f"--weather={tmp_path}/weather",
        f"--output={output_dir}",
    ]
    options = (
        "--regions 6 --calendar day-number --forest 3 3 --weather-fields 0 Air Baro 10"
    )
    main(
        [
            "analyze",
            *path_args,
            *options.split(),
            "--box",
            "-74.03",
            "-73.75",
            "40.63",
            "40.85",
        ]
    )
    assert "forest_rmse" in capsys.readouterr().out
    assert len(read_report_lines(output_dir / "flow_report")) == 21
    assert pd.read_parquet(output_dir / "summary").flow_trips.item() == len(enriched)

    summary = trip_analysis_run(spark, small_dir, output_dir).first()
    split_counts = run_reference_sql_as_pandas(
        "trip_feature_table", loaded_dir
    ).holdout.value_counts()
    assert summary.loaded_trips == len(run_reference_sql("trip_csv_load", small_dir))
    assert summary.clean_trips == len(run_reference_sql("trips_clean", loaded_dir))
    assert summary.enriched_trips == summary.flow_trips == len(enriched)
    assert (summary.train_trips, summary.test_trips) == (
        split_counts["train"],
        split_counts["test"],
    )

    flows = read_report_dict(output_dir / "flow_report", " : ")
    assert (len(flows), sum(map(int, flows.values()))) == (6, summary.flow_trips)
    assert (
        float(read_report_dict(output_dir / "silhouette_sweep", " : ")["3"])
        == summary.pickup_silhouette
    )
    assert (
        float(*read_report_lines(output_dir / "dropoff_silhouette"))
        == summary.dropoff_silhouette
    )
    mse = float(
        read_report_dict(output_dir / "linear_metrics", ": ")[
            "Mean Squared Error (MSE)"
        ]
    )
    rmse = float(
        read_report_dict(output_dir / "forest_metrics", ": ")[
            "Root Mean Squared Error (RMSE)"
        ]
    )
    assert (mse**0.5, rmse) == pytest.approx((summary.linear_rmse, summary.forest_rmse))
    for model in ("linear", "forest"):
        assert (
            len(pd.read_parquet(output_dir / f"{model}_predictions"))
            == summary.test_trips
        )
    assert pd.read_parquet(output_dir / "pickup_map").trip_count.sum() == len(enriched)
    assert pd.read_parquet(output_dir / "dropoff_maps").trip_count.sum() == 2 * len(
        enriched
    )

    scatter_df = spark.read.parquet(str(output_dir / "distance_duration_scatter"))
    assert_matches_sql(scatter_df, "trip_log_distance_duration", tmp_path / "enriched")
    assert scatter_df.toPandas().log_duration.mean() == pytest.approx(
        summary.avg_log_duration
    )
    csv_reader = spark.read.options(header=True, inferSchema=True)
    histogram_df = csv_reader.csv(str(output_dir / "duration_histogram"))
    assert_matches_sql(histogram_df, "log_duration_histogram", tmp_path / "enriched")
    profiles_df = csv_reader.csv(str(output_dir / "duration_profiles"))
    profiles_df = profiles_df.select("profile", *profiles_df.columns[:-1])
    assert_matches_sql(profiles_df, "duration_profiles_run", tmp_path / "enriched")


def test_failed_run_clears_stale_summary(spark, small_dir, tmp_path):
    OutputFolder(spark, tmp_path).table("summary", spark.range(1))
    archives = (f"{small_dir}/{name}_lines.parquet" for name in ("trip", "weather"))
    with pytest.raises(MissingWeatherError):
        analyze(spark, *archives, tmp_path, AnalysisSettings(require_weather=True))
    assert pd.read_parquet(tmp_path / "summary").empty


def test_list_command_prints_every_query_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_queries())
    assert all(line.endswith(".") for line in lines)


def test_every_query_is_documented():
    catalog = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert re.findall(r"^### (\w+)$", catalog, re.MULTILINE) == list(discover_queries())


def test_run_command_writes_query_result(spark, small_dir, tmp_path, capsys):
    main(
        [
            "run",
            "ranked_zone_flows",
            f"--data={small_dir}",
            f"--output={tmp_path}",
            "--layout=k4",
        ]
    )
    assert "flow_rank" in capsys.readouterr().out
    assert len(pd.read_parquet(tmp_path / "ranked_zone_flows")) == 10


def test_run_command_rejects_unsupported_option(small_dir, capsys):
    with pytest.raises(SystemExit):
        main(["run", "trips_clean", f"--data={small_dir}", "--layout=k4"])
    assert "does not take --layout" in capsys.readouterr().err
