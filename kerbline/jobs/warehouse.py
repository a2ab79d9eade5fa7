"""Catalog of warehouse tables and their storage locations."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from kerbline.runtime.folder import Folder
from kerbline.schemas import (
    CYCLE_SCHEMA,
    CYCLE_KEY,
    DATE,
    DEPLOYMENTS,
    INT,
    LONG,
    ORIGIN_SCHEMA,
    PICKUPS,
    REPORT_SCHEMA,
    RIDES,
    SKETCH,
    STORED_CYCLE_SCHEMA,
    STORED_RIDE_SCHEMA,
    TEXT,
    TIME,
    Feed,
    make_struct,
)
from kerbline.sources.tables import InsertOnlyTable, VersionedTable


@dataclass(frozen=True)
class Warehouse:
    """The locations and schemas of a fleet's tables.

    Attributes:
        root: The root folder, with one subfolder named after each table.
        locations: Path overrides by table name, for tables stored elsewhere.
    """

    spark: SparkSession
    root: str
    locations: Mapping[str, str] = field(default_factory=dict)

    def path(self, name: str) -> str:
        return self.locations.get(name, f"{self.root}/{name}")

    def base(self, feed: Feed) -> InsertOnlyTable:
        """Return the feed's base table: rides, deployments or pickups."""
        return base_table(self.spark, feed, self.path(feed.name))

    def origins(self, feed: Feed) -> VersionedTable:
        """Return the lineage table that maps each retractable base row to its source file."""
        path = f"{self.path(feed.name)}/_imports/origins"
        schema = make_struct(**{feed.key: TEXT}, file_name=TEXT)
        return VersionedTable(self.spark, path, schema, [feed.key])

    def withdrawn_files(self, feed: Feed) -> InsertOnlyTable:
        path = f"{self.path(feed.name)}/_imports/withdrawn"
        return InsertOnlyTable(
            self.spark, path, make_struct(file_name=TEXT), ["file_name"]
        )

    def read_rides(self) -> DataFrame:
        return self._read_input(RIDES)

    def read_tasks(self) -> tuple[DataFrame, DataFrame]:
        """Read the task tables as ``(deployments, pickups)``."""
        return self._read_input(DEPLOYMENTS), self._read_input(PICKUPS)

    @property
    def cycles(self) -> VersionedTable:
        return VersionedTable(
            self.spark, self.path("deployment_cycles"), STORED_CYCLE_SCHEMA, CYCLE_KEY
        )

    @property
    def slim_cycles(self) -> VersionedTable:
        """The cycles of each vehicle's latest deployments only."""
        return VersionedTable(
            self.spark, self.path("slim_cycles"), make_struct(CYCLE_SCHEMA, recency=INT)
        )

    @property
    def tagged_rides(self) -> VersionedTable:
        """Rides tagged with their deployment cycle."""
        cycle_fields = make_struct(
            deployment_task_id=TEXT, time_deployment=TIME, time_pickup=TIME
        )
        schema = make_struct(STORED_RIDE_SCHEMA, cycle_fields, holding_cycles=LONG)
        return VersionedTable(self.spark, self.path("tagged_rides"), schema)

    @property
    def reports(self) -> VersionedTable:
        return VersionedTable(
            self.spark, self.path("reports"), REPORT_SCHEMA, ["qr_code"]
        )

    @property
    def report_export(self) -> VersionedTable:
        """Reports exported as JSON Lines files."""
        schema = make_struct(value=TEXT)
        return VersionedTable(
            self.spark, self.path("report_export"), schema, file_format="text"
        )

    @property
    def activity_sketches(self) -> VersionedTable:
        """Daily cardinality sketches of active vehicles."""
        schema = make_struct(ride_date=DATE, rides=LONG, vehicles=SKETCH)
        return VersionedTable(self.spark, self.path("activity_sketches"), schema)

    @property
    def vehicle_registry(self) -> InsertOnlyTable:
        schema = make_struct(vehicle_id=TEXT, vehicle_key=LONG, load_no=INT)
        return InsertOnlyTable(
            self.spark, self.path("vehicle_registry"), schema, ["vehicle_id"]
        )

    @property
    def quarantine(self) -> InsertOnlyTable:
        """The CSV records that cannot be imported."""
        schema = make_struct(ORIGIN_SCHEMA, feed=TEXT, reason=TEXT, record_text=TEXT)
        return InsertOnlyTable(
            self.spark, self.path("quarantine"), schema, ORIGIN_SCHEMA.fieldNames()
        )

    def _read_input(self, feed: Feed) -> DataFrame:
        # Fail fast: reading a mistyped path as an empty table would wipe all downstream tables.
        if (
            feed.name in self.locations
            and not Folder(self.spark, self.path(feed.name)).exists()
        ):
            raise FileNotFoundError(
                f"There is no {feed.name} table at {self.path(feed.name)}"
            )
        return self.base(feed).read()


def base_table(spark: SparkSession, feed: Feed, path: str) -> InsertOnlyTable:
    sort_cols = ["vehicle_id", feed.event_time]
    return InsertOnlyTable(spark, path, feed.stored_schema, [feed.key], sort_cols)
