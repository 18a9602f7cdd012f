"""Column groups and schemas for all inputs and warehouse tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
STRING_ARRAY = ArrayType(STRING)
BINARY = BinaryType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()
RATE_DECIMAL = DecimalType(5, 4)
MEAN_DECIMAL = DecimalType(8, 2)


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


COUNT_FIELDS = [
    "bikes_available",
    "mechanical_bikes",
    "electric_bikes",
    "docks_available",
    "capacity",
]
FLAG_FIELDS = ["is_installed", "is_renting", "is_returning"]

STATION_TYPES = {
    "station_code": STRING,
    "station_name": STRING,
    **dict.fromkeys(COUNT_FIELDS, INT),
    **dict.fromkeys(FLAG_FIELDS, BOOLEAN),
    "latitude": DOUBLE,
    "longitude": DOUBLE,
    "last_reported": TIMESTAMP,
    "collected_at": TIMESTAMP,
}
STATION_FIELDS = list(STATION_TYPES)
SNAPSHOT_KEY = ["station_code", "collected_at"]
PAYLOAD_FIELDS = [name for name in STATION_FIELDS if name not in SNAPSHOT_KEY]

SNAPSHOT_TYPES = {
    **{
        name: STATION_TYPES[name]
        for name in ["station_code", "station_name", *COUNT_FIELDS, *FLAG_FIELDS]
    },
    "occupancy_rate": RATE_DECIMAL,
    "station_status": STRING,
    "latitude": DOUBLE,
    "longitude": DOUBLE,
    "last_reported": TIMESTAMP,
    "collected_at": TIMESTAMP,
}
SNAPSHOT_FIELDS = list(SNAPSHOT_TYPES)

# Inputs

PAGES_SCHEMA = schema(
    page_id=LONG, collected_at=TIMESTAMP, page_offset=INT, body=STRING
)
READINGS_SCHEMA = schema(arrival_no=LONG, **STATION_TYPES, received_at=TIMESTAMP)
CAPTURED_HISTORY_SCHEMA = schema(
    snapshot_id=LONG, **STATION_TYPES, inserted_at=TIMESTAMP
)
CAPTURED_STATE_SCHEMA = schema(**STATION_TYPES, updated_at=TIMESTAMP)
STORED_ROWS_SCHEMA = schema(
    station_code=STRING, collected_at=TIMESTAMP, inserted_at=TIMESTAMP
)
CYCLE_RUNS_SCHEMA = schema(run_id=LONG, run_at=TIMESTAMP, attempt_no=INT)

# A message's position in its topic, in sort key order. Messages published from the same page share
# an offset and are distinguished by index. Index and partition default to 0 for logs without them.
MESSAGE_POSITION_FIELDS = ["msg_offset", "msg_index", "msg_partition"]
MESSAGE_TYPES = {
    "msg_offset": LONG,
    "msg_index": INT,
    "msg_partition": INT,
    "msg_key": BINARY,
    "msg_value": BINARY,
    "received_at": TIMESTAMP,
}
MESSAGES_SCHEMA = schema(**MESSAGE_TYPES)

# Warehouse tables

HISTORY_SCHEMA = schema(snapshot_id=LONG, **SNAPSHOT_TYPES, inserted_at=TIMESTAMP)
LATEST_SCHEMA = schema(**SNAPSHOT_TYPES, updated_at=TIMESTAMP)
QUARANTINE_SCHEMA = schema(**MESSAGE_TYPES, reject_reason=STRING)
REJECTED_READINGS_SCHEMA = schema(
    arrival_no=LONG, **STATION_TYPES, received_at=TIMESTAMP, reject_reason=STRING
)


def _build_stats_schema(bucket_col: str, avg_cols: list[str]) -> StructType:
    return schema(
        **{bucket_col: TIMESTAMP},
        station_code=STRING,
        station_name=STRING,
        **{f"avg_{name}": MEAN_DECIMAL for name in avg_cols},
        avg_occupancy_rate=RATE_DECIMAL,
        min_bikes_available=INT,
        max_bikes_available=INT,
        snapshot_count=LONG,
        saturated_count=LONG,
        empty_count=LONG,
        capacity=INT,
    )


BIKE_COUNT_FIELDS = ["bikes_available", "mechanical_bikes", "electric_bikes"]
HOURLY_STATS_SCHEMA = _build_stats_schema(
    "hour_bucket", [*BIKE_COUNT_FIELDS, "docks_available"]
)
# Storage schema of the hourly table. Adds the exact sums needed for daily rollups.
HOURLY_TOTALS_SCHEMA = schema(
    **{field.name: field.dataType for field in HOURLY_STATS_SCHEMA},
    **dict.fromkeys(
        [*BIKE_COUNT_FIELDS, "docks_available", "occupancy_units", "rated_count"], LONG
    ),
)
DAILY_STATS_SCHEMA = _build_stats_schema("day_bucket", BIKE_COUNT_FIELDS)

RANKING_SCHEMA = schema(
    id=LONG,
    computed_at=TIMESTAMP,
    station_code=STRING,
    station_name=STRING,
    avg_occupancy_rate=RATE_DECIMAL,
    avg_bikes_available=MEAN_DECIMAL,
    saturation_minutes=INT,
    empty_minutes=INT,
    rank_saturation=INT,
    rank_availability=INT,
)
