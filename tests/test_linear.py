"""Compare feature encoding and the linear model with MLlib and a direct least-squares solution."""

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from curbline.models.encoding import ModelData
from curbline.models.features import TRAIN, build_feature_table
from curbline.plans import linear
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    make_table_df,
    june_datetime,
    run_reference_sql_as_pandas,
    read_report_lines,
    make_trip,
    make_trips_df,
)


@pytest.fixture(params=["small", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def rows(data_dir):
    rows = run_reference_sql_as_pandas("trip_feature_table", data_dir)
    is_train = rows.holdout == "train"
    return rows.assign(
        prediction=brute_force.predict_least_squares(rows, is_train, rows.trip_duration)
    )


def expected_summary(rows, is_train, is_test):
    predicted = brute_force.predict_least_squares(rows, is_train, rows.trip_duration)
    metrics = brute_force.compute_regression_metrics(
        rows.trip_duration[is_test], predicted[is_test]
    )
    return (int(is_train.sum()), int(is_test.sum()), *metrics)


def make_features_df(spark, times_and_durations, **options):
    trips = [
        make_trip(pickup_datetime=ts, trip_duration=duration)
        for ts, duration in times_and_durations
    ]
    weather = [
        (0, f"{ts.month}/{ts.day}/2016 {ts.hour}:00", 20.0, 1010.0, 0.0)
        for ts, _ in times_and_durations
    ]
    return build_feature_table(
        make_trips_df(spark, trips), make_table_df(spark, "weather", weather), **options
    )


def test_linear_run_metrics_match_least_squares(spark, data_dir, rows, tmp_path):
    expected = expected_summary(rows, rows.holdout == "train", rows.holdout == "test")
    assert_rows_equal(linear.linear_duration_run(spark, data_dir, tmp_path), [expected])
    report = dict(
        line.split(": ") for line in read_report_lines(tmp_path / "linear_metrics")
    )
    assert list(report) == ["Mean Squared Error (MSE)", "R-squared (R^2)", "MAE"]
    assert list(map(float, report.values())) == pytest.approx(
        [expected[2], *expected[4:]]
    )
    assert len(pd.read_parquet(tmp_path / "linear_predictions")) == expected[1]


def test_every_test_trip_is_predicted(spark, data_dir, rows):
    columns = ["id", "trip_duration", "prediction"]
    expected = rows.loc[rows.holdout == "test", columns].itertuples(index=False)
    assert_rows_equal(
        linear.linear_test_predictions(spark, data_dir).select(columns),
        expected,
        rel=1e-7,
    )


def test_coefficients_minimize_training_error(spark, data_dir, rows):
    intercept, *slots = sorted(linear.linear_coefficients(spark, data_dir).collect())
    assert (intercept.slot, intercept.term, slots[0].term) == (
        -1,
        "intercept",
        "passenger_count",
    )
    assert [slot.term for slot in slots[17:]] == [
        "weekend_or_weekday=weekday",
        "weekday_rush_hour=Normal",
    ]
    train = run_reference_sql_as_pandas("model_feature_vectors", data_dir).query(
        "holdout == 'train'"
    )
    weights = [slot.coefficient for slot in slots]
    predicted = np.stack(train.features) @ weights + intercept.coefficient
    reference = rows[rows.holdout == "train"]
    expected = brute_force.compute_regression_metrics(
        reference.trip_duration, reference.prediction
    )
    assert brute_force.compute_regression_metrics(
        train.trip_duration, predicted
    ) == pytest.approx(expected, rel=1e-9)


def test_day_number_calendar(spark, data_dir, rows):
    trips = run_reference_sql_as_pandas("trips_weather_enrich", data_dir).dropna(
        subset="passenger_count"
    )
    trips = trips[
        np.isfinite(trips[["temperature", "pressure", "precipitation"]]).all(axis=1)
    ]
    day = trips.pickup_datetime.dt.day
    hour = trips.pickup_datetime.dt.hour
    relabeled = trips.assign(
        day_of_week=day % 7,
        part_of_day=np.digitize(hour, [7, 12, 17]),
        weekend_or_weekday=day.isin([4, 5]),
        weekday_rush_hour=~day.isin([4, 5]) & hour.isin([8, 9, 15, 16, 17, 18, 19]),
    )
    assert len(relabeled) == len(rows)
    expected = expected_summary(relabeled, day < 24, day >= 24)
    assert_rows_equal(
        linear.legacy_calendar_linear_metrics(spark, data_dir), [expected]
    )


def test_log_log_model(spark, data_dir, rows):
    is_train = rows.holdout == "train"
    log_durations = np.log(rows.trip_duration)
    probe_row = rows.head(1).assign(
        log_great_circle=rows.log_great_circle + 1, holdout="probe"
    )
    rows_with_probe = pd.concat([rows, probe_row], ignore_index=True)
    predicted = brute_force.predict_least_squares(
        rows_with_probe,
        rows_with_probe.holdout == "train",
        np.log(rows_with_probe.trip_duration),
        ("log_great_circle",),
    )
    exponent = predicted.iloc[-1] - predicted.iloc[0]
    predicted = predicted.iloc[:-1][~is_train]
    _, log_rmse, log_r2, _ = brute_force.compute_regression_metrics(
        log_durations[~is_train], predicted
    )
    _, rmse, _, mae = brute_force.compute_regression_metrics(
        rows.trip_duration[~is_train], np.exp(predicted)
    )
    expected = (
        is_train.sum(),
        (~is_train).sum(),
        exponent,
        log_rmse,
        log_r2,
        rmse,
        mae,
    )
    assert_rows_equal(linear.log_distance_linear_metrics(spark, data_dir), [expected])


def test_errors_by_segment(spark, data_dir, rows):
    test = rows[rows.holdout == "test"]
    centers = brute_force.load_layout_centers(data_dir, "k3")
    zones = [
        brute_force.assign_clusters(
            test[[f"{endpoint}_longitude", f"{endpoint}_latitude"]].to_numpy(), centers
        )
        for endpoint in ("pickup", "dropoff")
    ]
    expected = [
        (*key, len(segment), *segment[["trip_duration", "prediction", "error"]].mean())
        for key, segment in test.assign(
            error=(test.trip_duration - test.prediction).abs()
        ).groupby([*zones, "weekday_rush_hour"])
    ]
    assert_rows_equal(
        linear.linear_error_by_segment(spark, data_dir), expected, rel=1e-7
    )


def test_backtest_refits_at_each_cutoff(spark, data_dir, rows):
    day = rows.day_of_month
    expected = [
        (n, *expected_summary(rows, day < n, day.between(n, n + 6)))
        for n in (10, 17, 24)
    ]
    assert_rows_equal(linear.linear_rolling_backtest(spark, data_dir), expected)


def test_empty_input_returns_null_metrics(spark, empty_dir):
    assert_rows_equal(
        linear.linear_duration_run(spark, empty_dir), [(0, 0, *[None] * 4)]
    )
    expected = [(cutoff, 0, 0, *[None] * 4) for cutoff in (10, 17, 24)]
    assert_rows_equal(linear.linear_rolling_backtest(spark, empty_dir), expected)


def test_holdout_splits_by_day_of_month_or_date(spark):
    times_and_durations = [
        (june_datetime(23, 23, 59, 59), 1000),
        (june_datetime(24, 0), 2000),
        (datetime(2016, 7, 1), 3000),
    ]
    for cutoff, expected_splits in [
        (24, "train test train"),
        (date(2016, 6, 24), "train test test"),
    ]:
        features_df = make_features_df(
            spark, times_and_durations, cutoff=cutoff
        ).orderBy("trip_duration")
        assert [row.holdout for row in features_df.collect()] == expected_splits.split()


def test_encoding_breaks_ties_lexicographically_and_can_filter_by_split(spark):
    data = ModelData.of(
        make_features_df(
            spark, [(june_datetime(day), 300) for day in (2, 10, 1, 3, 3, 30)]
        )
    )
    assert [slot.label for slot in data.encoding(["day_of_month"])] == [
        "3",
        "1",
        "10",
        "2",
    ]
    assert [slot.label for slot in data.encoding(["day_of_month"], [TRAIN])] == [
        "3",
        "1",
        "10",
    ]
