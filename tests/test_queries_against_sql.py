"""Check that every exact query matches the result of its reference SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest

from curbline.plans.catalog import discover_queries
from curbline.plans.sql import list_sql_queries
from curbline.runtime.parallel import run_concurrently
from tests.support import assert_matches_sql

QUERIES = discover_queries()

LOOKUP_JOIN_QUERIES = [
    "trips_weather_enrich",
    "trips_left_join_weather",
    "trip_text_fields",
    "text_filter_join_run",
    "trip_table_upsert",
    "daily_profile_refresh",
    "landmark_catchment_trips",
    "stream_clean_enrich",
    "stream_trip_weather_match",
]
TIMESTAMP_QUERIES = [
    "trip_csv_load",
    "weather_csv_load",
    "trip_calendar_features",
    "vendor_feed_quality",
    "weather_coverage_check",
    "weekly_cycle_series",
    "zone_hourly_balance",
    "stream_rejection_monitor",
]


def check(spark, name, data_dir):
    assert_matches_sql(QUERIES[name](spark, str(data_dir)), name, data_dir)


@pytest.fixture(scope="module")
def outcomes(request, spark, data_root, awkward_dir, empty_dir):
    """Return a completed comparison future per selected case. Small queries run faster concurrently."""
    data_dirs = {
        "realistic": data_root / "sf0.01",
        "awkward": awkward_dir,
        "empty": empty_dir,
    }
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.module is request.module and "outcomes" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            case: pool.submit(check, spark, case[0], data_dirs[case[1]])
            for case in cases
        }


@pytest.mark.parametrize("tables", ["realistic", "awkward", "empty"])
@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_reference_sql(outcomes, name, tables):
    outcomes[name, tables].result()


@pytest.mark.usefixtures("no_broadcast")
def test_lookup_joins_match_sql_without_broadcast(spark, awkward_dir):
    run_concurrently(
        spark,
        [partial(check, spark, name, awkward_dir) for name in LOOKUP_JOIN_QUERIES],
    )


def test_timestamp_queries_match_sql_in_dst_session_time_zone(
    spark, awkward_dir, configure
):
    configure("spark.sql.session.timeZone", "America/New_York")
    run_concurrently(
        spark, [partial(check, spark, name, awkward_dir) for name in TIMESTAMP_QUERIES]
    )
