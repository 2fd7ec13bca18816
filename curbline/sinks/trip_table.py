"""The trip table, with upsert support, and its incrementally refreshed daily profile."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, lit
from pyspark.sql.types import ArrayType, MapType, StructType

from curbline.functions.measures import log_duration, total_trip_count
from curbline.operators.cleaning import DEFAULT_RULES, CleaningRules
from curbline.operators.hourly import pooled_log_duration
from curbline.operators.joins import (
    SALT_COLUMN,
    LookupJoinType,
    Salting,
    fits_broadcast,
    join_lookup,
)
from curbline.operators.versions import latest_per_key
from curbline.runtime import filesystem
from curbline.runtime.frames import create_small_df
from curbline.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    STRING,
    TRIP_COLUMNS,
    TRIP_UPDATES,
    TRIPS,
    build_schema,
)
from curbline.sinks.batch_tables import BatchTable, KeyedTable
from curbline.sinks.buckets import BucketedTable
from curbline.sinks.outputs import OutputFolder

# Ordering columns that determine the latest update for a trip.
UPDATE_ORDER = ("sent_at", "update_id")

MIN_BUCKETS = 4
BYTES_PER_BUCKET = 128 * 1024 * 1024
# A single task sorts each bucket, and rows are many times larger in memory than compressed on disk.
ROWS_PER_BUCKET = 500_000

_BUCKET_KEY = ("id", SALT_COLUMN)
_STORED_TRIPS_SCHEMA = StructType([*TRIPS, *build_schema(**{SALT_COLUMN: INT})])
# Per-ingestion metadata: source file paths and sizes, plus the bucket layout if data was copied.
_INGESTION_SCHEMA = build_schema(
    files=MapType(STRING, LONG), buckets=INT, hot_keys=ArrayType(LONG)
)
_DAILY_TOTALS_SCHEMA = build_schema(
    pickup_date=DATE,
    count_before=LONG,
    trip_count=LONG,
    total_log_duration=DOUBLE,
    intakes=INT,
    merges=INT,
)


class TableVersion(NamedTuple):
    """A table version, identified by the number of committed trip ingestions and update merges."""

    intakes: int = 0
    merges: int = 0


class TripTable:
    """A merge-on-read trip table. The latest update for an id replaces all trips with that id.

    A merge writes only the updates, so its cost is independent of table size. Updates are ordered
    by ``sent_at`` and ``update_id``, so trips and updates may arrive out of order or be replayed.
    Trips are bucketed by id, with hot keys salted across all buckets, so even large update sets
    shuffle only the update side. With ``copy=False``, the source files are read in place.
    """

    def __init__(self, output: OutputFolder, copy: bool = True):
        self._spark = output.spark
        self._copy = copy
        self._trips_path = output.claim("trips")
        self._intakes = BatchTable(
            output.spark, output.claim("intakes"), _INGESTION_SCHEMA
        )
        self._corrections = KeyedTable(
            output.spark,
            output.claim("corrections"),
            TRIP_UPDATES,
            ["id"],
            UPDATE_ORDER,
        )

    def take_in(self, location: str) -> None:
        """Ingest the trip Parquet files added to ``location`` since the last ingestion.

        An interrupted ingestion leaves the table unchanged. Previously ingested files must not be
        modified or deleted.
        """
        ingested = dict(
            item
            for ingestion in self._intake_rows()
            for item in ingestion.files.items()
        )
        current = filesystem.get_data_file_sizes(self._spark, location)
        if changed := sorted(
            path for path, size in ingested.items() if current.get(path) != size
        ):
            raise ValueError(
                f"{changed[0]} has changed or gone; build the table in a new folder"
            )
        files = {path: size for path, size in current.items() if path not in ingested}
        if not files:
            return
        batch_no = self.version().intakes + 1
        num_buckets = None
        hot_keys = None
        if self._copy:
            trips = self._read_files(files)
            estimate = max(
                sum(files.values()) / BYTES_PER_BUCKET, trips.count() / ROWS_PER_BUCKET
            )
            num_buckets = max(MIN_BUCKETS, math.ceil(estimate))
            salting = Salting.of(trips, ["id"], num_buckets)
            self._buckets(batch_no, num_buckets).write(salting.spread(trips))
            hot_keys = salting.hot_keys
        manifest = create_small_df(
            self._spark, [(files, num_buckets, hot_keys)], _INGESTION_SCHEMA
        )
        self._intakes.write(manifest.coalesce(1), batch_no)

    def merge(self, updates: DataFrame) -> None:
        """Upsert corrected and late-arriving trips. An interrupted merge has no effect."""
        latest_updates = latest_per_key(updates, ["id"], UPDATE_ORDER)
        self._corrections.upsert(latest_updates, self.version().merges + 1)

    def version(self) -> TableVersion:
        """Return the current table version."""
        return TableVersion(
            len(self._intakes.numbers()), len(self._corrections.batches.numbers())
        )

    def read(self) -> DataFrame:
        """Read the current trips with their latest ``update_id`` (null if never updated)."""
        updates = self._corrections.read()
        unchanged_dfs = (
            self._join(
                ingestion, lit(True), TRIP_COLUMNS, updates.select("id"), "left_anti"
            )
            for ingestion in self._intake_rows()
        )
        return _union_by_name(
            [updates.select(*TRIP_COLUMNS, "update_id"), *unchanged_dfs]
        )

    def changes(
        self, since: TableVersion, where: Column, columns: Sequence[str]
    ) -> DataFrame:
        """Return the change feed since a version, with ``columns`` of the trips matching ``where``.

        ``sign`` is the row count delta after corrections: 1 for an insert, -1 for a retraction, or
        0 for a new trip that is already superseded. ``delivered`` is the delta before corrections.
        """
        before = self._corrections.read(since.merges)
        after = self._corrections.read()
        newly_updated_ids = after.select("id").join(before, "id", "left_anti")
        needs_rescan = since.intakes > 0 and not newly_updated_ids.isEmpty()
        change_dfs = [
            updates.filter(where).selectExpr(
                *columns, f"{sign} AS sign", "0 AS delivered"
            )
            for sign, updates in ((-1, before), (1, after))
        ]
        for ingestion in self._intake_rows():
            if ingestion.batch_no > since.intakes:
                trips = self._join(
                    ingestion, where, columns, after.select("id", "update_id"), "left"
                )
                sign = "int(update_id IS NULL) AS sign"
                change_dfs.append(trips.selectExpr(*columns, sign, "1 AS delivered"))
            elif needs_rescan:
                trips = self._join(
                    ingestion, where, columns, newly_updated_ids, "left_semi"
                )
                change_dfs.append(
                    trips.selectExpr(*columns, "-1 AS sign", "0 AS delivered")
                )
        return _union_by_name(change_dfs)

    def _join(
        self,
        ingestion: Row,
        where: Column,
        columns: Sequence[str],
        ids: DataFrame,
        how: LookupJoinType,
    ) -> DataFrame:
        """Filter and project one ingestion's trips before joining them with ``ids``."""
        columns = ["id", *(name for name in columns if name != "id")]
        if ingestion.buckets is None:
            trips = self._read_files(ingestion.files).filter(where).select(*columns)
            return join_lookup(trips, ids, ["id"], how)
        bucketed = self._buckets(ingestion.batch_no, ingestion.buckets).read(
            _STORED_TRIPS_SCHEMA
        )
        trips = bucketed.filter(where).select(*columns, SALT_COLUMN)
        if fits_broadcast(ids):
            return trips.drop(SALT_COLUMN).join(broadcast(ids), "id", how)
        salted_ids = Salting(["id"], ingestion.buckets, ingestion.hot_keys).repeat(ids)
        return trips.join(salted_ids, list(_BUCKET_KEY), how).drop(SALT_COLUMN)

    def _intake_rows(self) -> list[Row]:
        return self._intakes.read().collect()

    def _read_files(self, paths: Iterable[str]) -> DataFrame:
        return self._spark.read.schema(TRIPS).parquet(
            *map(filesystem.literal_pattern, paths)
        )

    def _buckets(self, batch_no: int, count: int) -> BucketedTable:
        return BucketedTable(
            self._spark, f"{self._trips_path}/batch_no={batch_no}", _BUCKET_KEY, count
        )


class DailyProfile:
    """Count and mean log duration of a trip table's clean trips per pickup date.

    Each refresh writes the deltas that new trips and updates contribute to the daily totals, plus
    a checkpoint row recording the table version it processed.
    """

    def __init__(self, output: OutputFolder, rules: CleaningRules = DEFAULT_RULES):
        self._totals = BatchTable(
            output.spark, output.claim("daily_profile"), _DAILY_TOTALS_SCHEMA
        )
        self._rules = rules

    def refresh(self, table: TripTable) -> None:
        """Refresh incrementally. No trips are read if the table version is unchanged."""
        batches = self._totals.numbers()
        version = table.version()
        checkpoint = (
            self._totals.read(batches[-1:])
            .select(*TableVersion._fields)
            .dropna()
            .first()
        )
        since = TableVersion(*checkpoint or ())
        if since != version:
            marker = create_small_df(
                self._totals.spark, [version], "intakes int, merges int"
            )
            self._totals.write(
                _union_by_name([self.difference(table, since), marker]), len(batches)
            )

    def difference(self, table: TripTable, since: TableVersion) -> DataFrame:
        """Aggregate the table's changes since a version into deltas to the daily totals."""
        is_valid = self._rules.is_clean() & isnotnull("pickup_datetime")
        return (
            table.changes(since, is_valid, ["pickup_datetime", "trip_duration"])
            .groupBy(col("pickup_datetime").cast("date").alias("pickup_date"))
            .agg(
                F.sum("delivered").alias("count_before"),
                F.sum("sign").alias("trip_count"),
                F.sum(col("sign") * log_duration()).alias("total_log_duration"),
            )
        )

    def read(self) -> DataFrame:
        """Read the profile as of the last refresh. ``count_before`` is the pre-correction count."""
        count_before = F.sum("count_before").alias("count_before")
        return (
            self._totals.read()
            .groupBy("pickup_date")
            .agg(count_before, total_trip_count(), pooled_log_duration())
            .filter((col("count_before") > 0) | (col("trip_count") > 0))
        )


def _union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
