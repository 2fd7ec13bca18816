"""The three cleaning rules that filter out faulty meter records, and per-rule rejection counts."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, isnan, try_divide, when

from curbline.functions.geo import BoundingBox, Point
from curbline.functions.measures import trip_count

OUTCOMES = ("duration", "stationary", "outside_box", "kept")


@dataclass(frozen=True)
class CleaningRules:
    """Inclusive bounds for a valid trip. Defaults to three minutes to six hours, within the city."""

    min_duration: int = 180
    max_duration: int = 21600
    box: BoundingBox = BoundingBox(west=-74.03, east=-73.75, south=40.63, north=40.85)

    def has_plausible_duration(self) -> Column:
        """Check that the duration is within bounds; null for a null duration."""
        return col("trip_duration").between(self.min_duration, self.max_duration)

    def is_inside_box(self) -> Column:
        """Check that pickup and dropoff are in the box; never true for null or NaN coordinates."""
        return self.box.contains(Point.of("pickup")) & self.box.contains(
            Point.of("dropoff")
        )

    def is_clean(self) -> Column:
        """Check all three rules, in a form that lets range predicates push down to the Parquet scan."""
        return self.has_plausible_duration() & self.is_inside_box() & ~is_stationary()

    def faults(self) -> dict[str, Column]:
        """Return a non-null violation flag for each rule, evaluated independently."""
        return {
            "bad_duration": ~self.has_plausible_duration().eqNullSafe(True),
            "stationary": is_stationary(),
            "outside_box": ~self.is_inside_box().eqNullSafe(True),
        }

    def outcome(self) -> Column:
        """Return one of ``OUTCOMES``: the first rule a trip violates, or ``kept``."""
        violations = self.faults()
        return (
            when(violations["bad_duration"], "duration")
            .when(violations["stationary"], "stationary")
            .when(violations["outside_box"], "outside_box")
            .otherwise("kept")
        )


DEFAULT_RULES = CleaningRules()


def is_stationary() -> Column:
    """Check whether pickup and dropoff coordinates are identical. Null and NaN never match."""
    same_longitude, same_latitude = (
        ((start == end) & ~isnan(start)).eqNullSafe(True)
        for start, end in zip(Point.of("pickup"), Point.of("dropoff"), strict=True)
    )
    return same_longitude & same_latitude


def filter_duration(
    trips: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Keep trips whose duration is within bounds."""
    return trips.filter(rules.has_plausible_duration())


def filter_non_stationary(trips: DataFrame) -> DataFrame:
    """Drop trips with identical pickup and dropoff coordinates."""
    return trips.filter(~is_stationary())


def filter_bounding_box(
    trips: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Keep trips that start and end inside the bounding box."""
    return trips.filter(rules.is_inside_box())


def clean_trips(trips: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return trips that pass all three rules unchanged, with no other validation or deduplication."""
    return trips.filter(rules.is_clean())


def outcome_counts() -> list[Column]:
    """Return one row count aggregate for each value of ``outcome``."""
    return [count_if(col("outcome") == outcome).alias(outcome) for outcome in OUTCOMES]


def count_cleaning_outcomes(
    trips: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the trip count and share for each of the four outcomes, including those with no trips."""
    return (
        trips.select(rules.outcome().alias("outcome"))
        .agg(count("*").alias("total"), *outcome_counts())
        .unpivot("total", list(OUTCOMES), "outcome", "trip_count")
        .select(
            "outcome", "trip_count", try_divide("trip_count", "total").alias("share")
        )
    )


def count_rule_overlap(
    trips: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count trips for each combination of rule violations."""
    flags = (flag.alias(name) for name, flag in rules.faults().items())
    return trips.groupBy(*flags).agg(trip_count())
