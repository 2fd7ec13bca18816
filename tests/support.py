"""Helpers for building small test tables and comparing results."""

import math
import uuid
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from curbline import schemas
from curbline.plans.sql import get_query_sql
from curbline.runtime.frames import create_small_df
from curbline.sources.tables import TABLE_SCHEMAS

SCHEMAS = {**TABLE_SCHEMAS, "trip_lines": schemas.LINES, "weather_lines": schemas.LINES}
NAN = float("nan")
INF = float("inf")


def june_datetime(
    day: int, hour: int = 12, minute: int = 0, second: int = 0
) -> datetime:
    return datetime(2016, 6, day, hour, minute, second)


def make_trip(**overrides) -> dict:
    """Build a valid synthetic ten-minute trip with optional column overrides."""
    return {
        "id": "id1",
        "vendor_id": 1,
        "pickup_datetime": june_datetime(1),
        "dropoff_datetime": june_datetime(1, minute=10),
        "passenger_count": 1,
        "pickup_longitude": -73.99,
        "pickup_latitude": 40.73,
        "dropoff_longitude": -73.96,
        "dropoff_latitude": 40.78,
        "store_and_fwd_flag": "N",
        "trip_duration": 600,
    } | overrides


def make_trips_df(spark: SparkSession, trips: Iterable[dict]) -> DataFrame:
    return make_table_df(spark, "trips", trips)


def make_table_df(
    spark: SparkSession, table: str, rows: Iterable[dict | Sequence]
) -> DataFrame:
    schema = SCHEMAS[table]
    return create_small_df(
        spark, [_row_values(row, schema.names) for row in rows], schema
    )


def append_table_file(
    data_dir: Path, table: str, rows: Iterable[dict | Sequence] | pa.Table
) -> None:
    """Atomically append one Parquet file to a table under `data_dir`."""
    if not isinstance(rows, pa.Table):
        columns = SCHEMAS[table].names
        records = [
            dict(zip(columns, _row_values(row, columns), strict=True)) for row in rows
        ]
        rows = pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[table]))
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    staging_path = table_dir / f".{uuid.uuid4().hex}.parquet"
    pq.write_table(rows, staging_path)
    staging_path.rename(table_dir / staging_path.name[1:])


def unpack_lines(data_dir: str, table: str, output_dir: Path) -> None:
    """Reconstruct text files from a Parquet archive of raw lines."""
    output_dir.mkdir(parents=True)
    lines = pd.read_parquet(f"{data_dir}/{table}.parquet").sort_values("line_no")
    for file_name, file_lines in lines.groupby(
        lines.get("file_name", lambda _: f"{table}.csv")
    ):
        (output_dir / file_name).write_text(
            "".join(f"{line}\n" for line in file_lines.raw_line)
        )


def run_reference_sql(query_name: str, data_dir: str | Path) -> pa.Table:
    """Run a query's reference SQL in DuckDB and return the result."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.read_parquet(str(files)).create_view(table)
            else:
                conn.register(table, to_arrow_schema(SCHEMAS[table]).empty_table())
        return conn.sql(get_query_sql(query_name)).to_arrow_table()


def run_reference_sql_as_pandas(query_name: str, data_dir: str | Path) -> pd.DataFrame:
    return run_reference_sql(query_name, data_dir).to_pandas()


def assert_matches_sql(
    result_df: DataFrame, query_name: str, data_dir: str | Path
) -> None:
    expected = run_reference_sql(query_name, data_dir)
    assert result_df.columns == expected.column_names
    assert_rows_equal(result_df, [tuple(row.values()) for row in expected.to_pylist()])


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: Iterable, rel: float = 1e-9
) -> None:
    """Assert that rows match in any order, with a float tolerance and NaN equal to NaN."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_sort_key) for side in (rows, expected)
    )
    assert len(actual_rows) == len(expected_rows), (
        actual_rows[:10],
        expected_rows[:10],
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert _values_match(
            actual_row, expected_row, rel
        ), f"{actual_row} != {expected_row}"


def read_report_lines(report_dir: Path) -> list[str]:
    """Read the lines of a report, which must consist of a single part file."""
    (part_file,) = report_dir.glob("part-*")
    return part_file.read_text().splitlines()


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def _row_values(row: dict | Sequence, columns: Sequence[str]) -> Sequence:
    return [row.get(column) for column in columns] if isinstance(row, dict) else row


def _sort_key(row: tuple) -> tuple:
    """Sort by rounded values first, so float error cannot reorder rows that differ elsewhere."""
    return _value_sort_key(row, digits=7), _value_sort_key(row, digits=17)


def _value_sort_key(value, digits: int) -> tuple:
    if isinstance(value, tuple | list):
        return (3, [_value_sort_key(item, digits) for item in value])
    if value is None or value != value:
        return (int(value is None), 0)
    return (2, float(f"{value:.{digits}g}") if isinstance(value, float) else value)


def _values_match(actual, expected, rel: float) -> bool:
    if isinstance(actual, tuple | list) and isinstance(expected, tuple | list):
        return len(actual) == len(expected) and all(
            _values_match(*pair, rel) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=rel, abs_tol=1e-11)
    return actual == expected
