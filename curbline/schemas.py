"""Input table schemas. Timestamps are wall-clock values without a time zone."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIME = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TRIPS = build_schema(
    id=STRING,
    vendor_id=LONG,
    pickup_datetime=TIME,
    dropoff_datetime=TIME,
    passenger_count=INT,
    pickup_longitude=DOUBLE,
    pickup_latitude=DOUBLE,
    dropoff_longitude=DOUBLE,
    dropoff_latitude=DOUBLE,
    store_and_fwd_flag=STRING,
    trip_duration=LONG,
)

TRIP_UPDATES = StructType([*build_schema(update_id=LONG, sent_at=TIME), *TRIPS])

WEATHER = build_schema(
    source_row=LONG,
    obs_hour=STRING,
    temperature=DOUBLE,
    pressure=DOUBLE,
    precipitation=DOUBLE,
)

LINES = build_schema(file_name=STRING, line_no=LONG, raw_line=STRING)

LANDMARKS = build_schema(
    landmark_id=LONG,
    landmark_name=STRING,
    kind=STRING,
    longitude=DOUBLE,
    latitude=DOUBLE,
)

ZONE_CENTERS = build_schema(
    layout=STRING, zone_no=INT, longitude=DOUBLE, latitude=DOUBLE
)

TRIP_COLUMNS = tuple(TRIPS.names)
COORDINATES = (
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
)
WEATHER_MEASURES = ("temperature", "pressure", "precipitation")
