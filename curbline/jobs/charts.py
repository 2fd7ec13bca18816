"""Write the datasets for the trip duration charts."""

from pyspark.sql import DataFrame

from curbline.functions.calendar import CalendarMode
from curbline.operators.distance import compute_log_distance_duration
from curbline.operators.distribution import duration_histogram
from curbline.operators.profiles import duration_profiles
from curbline.runtime.workspace import materialize
from curbline.sinks.outputs import OutputFolder


def write_duration_profiles(
    trips: DataFrame, output: OutputFolder, calendar: CalendarMode = CalendarMode.ACTUAL
) -> DataFrame:
    """Write ``duration_profiles``: one CSV file per profile, in chart order."""
    profiles = materialize(duration_profiles(trips, calendar))
    output.sheet(
        "duration_profiles", profiles, order_by=["sort_order"], split_by=["profile"]
    )
    return profiles


def write_duration_histogram(trips: DataFrame, output: OutputFolder) -> None:
    """Write the ``duration_histogram`` as a CSV file."""
    output.sheet("duration_histogram", duration_histogram(trips), order_by=["bin_no"])


def write_distance_duration_scatter(
    trips: DataFrame, output: OutputFolder
) -> DataFrame:
    """Write the ``distance_duration_scatter`` table, with one point per trip."""
    return output.table(
        "distance_duration_scatter", compute_log_distance_duration(trips)
    )
