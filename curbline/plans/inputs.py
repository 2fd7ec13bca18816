"""Input tables for the named queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from curbline.functions.calendar import CalendarMode, calendar_features
from curbline.functions.zones import Zones
from curbline.models.encoding import ModelData
from curbline.models.features import build_feature_table
from curbline.operators.cleaning import clean_trips
from curbline.operators.flows import with_zones
from curbline.runtime import filesystem
from curbline.sources.layouts import load_layout, load_layouts
from curbline.sources.lines import read_lines
from curbline.sources.tables import read_table, table_path

# Zone layout names: three large regions, or many small zones.
REGION_LAYOUT = "k3"
FINE_LAYOUT = "fine"


@dataclass(frozen=True)
class InputTables:
    """Loader for the tables in a data directory, either raw or prepared with the default rules."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read a stored table without transforming it."""
        return read_table(self.spark, self.data_dir, name)

    def delivery(self, name: str) -> str:
        """Return the path of the raw text directory ``name``, falling back to its archive table."""
        raw_dir = f"{self.data_dir}/{name}"
        return (
            raw_dir
            if filesystem.exists(self.spark, raw_dir)
            else table_path(self.data_dir, name)
        )

    def lines(self, name: str) -> DataFrame:
        """Read the lines of a raw text input."""
        return read_lines(self.spark, self.delivery(name))

    def clean_trips(self) -> DataFrame:
        """Return the trips that pass the cleaning rules."""
        return clean_trips(self.table("trips"))

    def labeled_trips(self) -> DataFrame:
        """Return clean trips with calendar features, excluding those with a null pickup time."""
        trips = self.clean_trips().dropna(subset="pickup_datetime")
        return trips.withColumns(calendar_features("pickup_datetime"))

    def layouts(self) -> dict[str, Zones]:
        """Load all zone layouts, keyed by name."""
        return load_layouts(self.table("zone_centers"))

    def zones(self, layout: str = REGION_LAYOUT) -> Zones:
        """Load a zone layout by name."""
        return load_layout(self.table("zone_centers"), layout)

    def zoned_trips(self, layout: str = REGION_LAYOUT) -> DataFrame:
        """Return clean trips with their pickup and dropoff zones."""
        return with_zones(self.clean_trips(), self.zones(layout))

    def features(self, calendar: CalendarMode = CalendarMode.ACTUAL) -> DataFrame:
        """Build the feature table for the duration models."""
        return build_feature_table(self.clean_trips(), self.table("weather"), calendar)

    def model_data(self, calendar: CalendarMode = CalendarMode.ACTUAL) -> ModelData:
        """Return the feature table with its category counts."""
        return ModelData.of(self.features(calendar))
