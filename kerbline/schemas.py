"""Table schemas and definitions of the three feeds that populate the base tables."""

from dataclasses import dataclass, field, replace

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
TIME = TimestampType()
DATE = DateType()
NUMBER = DoubleType()
INT = IntegerType()
LONG = LongType()
FLAG = BooleanType()
SKETCH = BinaryType()


def make_struct(*schemas: StructType, **columns: DataType) -> StructType:
    """Build a struct type from the fields of ``schemas``, followed by the nullable ``columns``."""
    base_fields = [column for schema in schemas for column in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


_TRIP_SCHEMA = make_struct(
    ride_id=TEXT,
    vehicle_id=TEXT,
    time_ride_start=TIME,
    time_ride_end=TIME,
    start_lat=NUMBER,
    start_lng=NUMBER,
    end_lat=NUMBER,
    end_lng=NUMBER,
)
RIDE_SCHEMA = make_struct(_TRIP_SCHEMA, gross_amount=NUMBER)
STORED_RIDE_SCHEMA = make_struct(_TRIP_SCHEMA, distance=NUMBER, gross_amount=NUMBER)
DEPLOYMENT_SCHEMA = make_struct(
    task_id=TEXT, vehicle_id=TEXT, time_task_created=TIME, time_task_resolved=TIME
)
PICKUP_SCHEMA = make_struct(
    task_id=TEXT,
    vehicle_id=TEXT,
    qr_code=TEXT,
    time_task_created=TIME,
    time_task_resolved=TIME,
)

# Row lineage. Incoming rows are deduplicated by key, keeping the first ordered by these columns.
ORIGIN_SCHEMA = make_struct(file_name=TEXT, record_no=LONG)
BUCKET_RECORD_SCHEMA = make_struct(ORIGIN_SCHEMA, record_text=TEXT)
FILE_CHUNK_SCHEMA = make_struct(file_name=TEXT, piece_no=LONG, content=BinaryType())
BUCKET_FILE_SCHEMA = make_struct(file_name=TEXT, size=LONG, modified_ns=LONG)
REPORT_REQUEST_SCHEMA = make_struct(request_id=LONG, qr_code=TEXT, time_requested=TIME)

CYCLE_SCHEMA = make_struct(
    deployment_task_id=TEXT,
    pickup_task_id=TEXT,
    vehicle_id=TEXT,
    qr_code=TEXT,
    time_deployment=TIME,
    time_pickup=TIME,
)
STORED_CYCLE_SCHEMA = make_struct(make_struct(id=LONG), CYCLE_SCHEMA)
CYCLE_KEY = ("deployment_task_id", "pickup_task_id", "qr_code")

POINT_SCHEMA = make_struct(latitude=NUMBER, longitude=NUMBER)
REPORTED_RIDE_SCHEMA = make_struct(
    ride_id=TEXT,
    revenue=NUMBER,
    ride_distance=NUMBER,
    time_ride_start=TIME,
    time_ride_end=TIME,
    start_point=POINT_SCHEMA,
    end_point=POINT_SCHEMA,
)
REPORTED_DEPLOYMENT_SCHEMA = make_struct(
    deployment_task_id=TEXT, vehicle_id=TEXT, time_deployment=TIME
)
REPORT_SCHEMA = make_struct(
    qr_code=TEXT,
    status=TEXT,
    rides=ArrayType(REPORTED_RIDE_SCHEMA),
    deployments=ArrayType(REPORTED_DEPLOYMENT_SCHEMA),
)


@dataclass(frozen=True)
class Feed:
    """A CSV source and its target table.

    Attributes:
        name: The target table name.
        schema: The fields of a CSV record in file order. The first is the table's primary key.
        stored_schema: The target table schema, including derived columns.
        event_time: The timestamp column used to order a vehicle's events.
        prefix: The name prefix of the feed's source files.
    """

    name: str
    schema: StructType
    stored_schema: StructType
    event_time: str
    prefix: str = field(compare=False)

    def under(self, prefix: str) -> "Feed":
        """Return a copy of this feed with a different file name prefix."""
        return replace(self, prefix=prefix)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def key(self) -> str:
        return self.schema[0].name

    @property
    def staged_schema(self) -> StructType:
        """The schema of rows that have been parsed but not yet merged into the table."""
        return make_struct(self.schema, ORIGIN_SCHEMA, time_received=TIME)


RIDES = Feed(
    "rides",
    RIDE_SCHEMA,
    STORED_RIDE_SCHEMA,
    event_time="time_ride_start",
    prefix="rides",
)
DEPLOYMENTS = Feed(
    "deployments",
    DEPLOYMENT_SCHEMA,
    DEPLOYMENT_SCHEMA,
    event_time="time_task_resolved",
    prefix="deployments",
)
PICKUPS = Feed(
    "pickups",
    PICKUP_SCHEMA,
    PICKUP_SCHEMA,
    event_time="time_task_created",
    prefix="pickups",
)
FEEDS = (RIDES, DEPLOYMENTS, PICKUPS)
TASK_FEEDS = (DEPLOYMENTS, PICKUPS)
