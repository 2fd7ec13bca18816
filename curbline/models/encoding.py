"""Feature rows as numeric vectors.

The vectors equal those of MLlib's StringIndexer, OneHotEncoder and VectorAssembler. Written as
plain expressions they stay inside generated code, are fitted by one aggregation, and also cope
with a feature that has a single label.
"""

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, row_number

from curbline.functions.calendar import CALENDAR_FEATURES
from curbline.functions.measures import total_trip_count, trip_count
from curbline.models.features import MODEL_FEATURES, TEST, TRAIN
from curbline.schemas import INT, STRING, build_schema

SLOT_SCHEMA = build_schema(slot=INT, term=STRING, feature=STRING, label=STRING)


class FeatureSlot(NamedTuple):
    """One place in the vector: a numeric feature, or the indicator of one ``label``."""

    feature: str
    label: str | None = None

    @property
    def term(self) -> str:
        """The slot's name in reports, such as ``part_of_day=evening``."""
        return self.feature if self.label is None else f"{self.feature}={self.label}"

    @property
    def sql(self) -> str:
        """The slot's number for a feature row. As text, a whole vector is built in one JVM call."""
        if self.label is None:
            return f"double(`{self.feature}`)"
        label = self.label.replace("\\", "\\\\").replace("'", "\\'")
        return f"double(`{self.feature}` = '{label}')"


Encoding = tuple[FeatureSlot, ...]


def feature_vector(encoding: Encoding) -> Column:
    """The ``features`` array. A label without a slot, seen before or not, is all zeros."""
    return expr(f"array({', '.join(slot.sql for slot in encoding)})").alias("features")


def encoding_to_rows(encoding: Encoding) -> list[tuple]:
    """The encoding as rows of the ``SLOTS`` schema, to be stored with a model."""
    return [(number, slot.term, *slot) for number, slot in enumerate(encoding)]


def encoding_from_rows(rows: Iterable[Row]) -> Encoding:
    """The inverse of ``slot_rows``."""
    return tuple(
        FeatureSlot(row.feature, row.label)
        for row in sorted(rows, key=lambda row: row.slot)
    )


def index_categories(
    rows: DataFrame, features: Sequence[str] = CALENDAR_FEATURES
) -> DataFrame:
    """Number each feature's labels from the most frequent, ties by text. The last gets no slot."""
    labels = [col(name).cast("string").alias(name) for name in features]
    feature = Window.partitionBy("feature")
    place = row_number().over(feature.orderBy(desc("trip_count"), "label"))
    return (
        rows.groupBy(*features)
        .agg(trip_count())
        .unpivot("trip_count", labels, "feature", "label")
        .groupBy("feature", "label")
        .agg(total_trip_count())
        .withColumns(
            {
                "category_index": place - 1,
                "has_slot": place < F.count("*").over(feature),
            }
        )
    )


@dataclass(frozen=True)
class ModelData:
    """A feature table, and its ``groups``: the trips per combination of labels and holdout side.

    The calendar allows fewer than four thousand combinations, however many trips there are.
    """

    rows: DataFrame
    groups: list[Row]

    @classmethod
    def of(cls, rows: DataFrame, *aggregates: Column) -> "ModelData":
        """Count the groups, and compute any further aggregates in the same pass."""
        totals = (
            trip_count(),
            F.sum("trip_duration").alias("total_seconds"),
            *aggregates,
        )
        return cls(
            rows,
            sorted(rows.groupBy(*CALENDAR_FEATURES, "holdout").agg(*totals).collect()),
        )

    @property
    def train(self) -> DataFrame:
        """The rows to learn from."""
        return self.rows.filter(col("holdout") == TRAIN)

    @property
    def test(self) -> DataFrame:
        """The held-out rows."""
        return self.rows.filter(col("holdout") == TEST)

    @property
    def train_trips(self) -> int:
        """The number of train rows."""
        return self._trips_by("holdout")[TRAIN]

    @property
    def train_mean(self) -> float | None:
        """The mean duration of the train rows, if there are any."""
        seconds = sum(
            group.total_seconds for group in self.groups if group.holdout == TRAIN
        )
        return seconds / self.train_trips if self.train_trips else None

    def side_counts(self) -> list[Column]:
        """``train_trips`` and ``test_trips`` as constant columns."""
        counts = self._trips_by("holdout")
        return [
            lit(counts[side]).cast("long").alias(f"{side}_trips")
            for side in (TRAIN, TEST)
        ]

    def encoding(
        self,
        features: Sequence[str] = MODEL_FEATURES,
        sides: Sequence[str] = (TRAIN, TEST),
    ) -> Encoding:
        """A slot per numeric feature, and per label in the order of ``index_categories``.

        Labels are counted on the given ``sides``. Their order does not depend on any duration.
        """
        slots = []
        for name in features:
            if name in CALENDAR_FEATURES:
                counts = self._trips_by(name, sides)
                ranked = sorted((-count, label) for label, count in counts.items())
                slots += [FeatureSlot(name, label) for _, label in ranked[:-1]]
            else:
                slots.append(FeatureSlot(name))
        return tuple(slots)

    def vectors(self, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
        """Every row's id, side, label and vector, without the raw feature columns."""
        vector = feature_vector(self.encoding(features))
        return self.rows.select("id", "holdout", "trip_duration", vector)

    def _trips_by(
        self, feature: str, sides: Sequence[str] = (TRAIN, TEST)
    ) -> Counter[str]:
        counts = Counter()
        for group in self.groups:
            if group.holdout in sides:
                counts[str(group[feature])] += group.trip_count
        return counts
