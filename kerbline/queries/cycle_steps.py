"""Individual steps of the cycle rebuild, exposed for debugging."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.jobs.cycles import rebuild_cycles
from kerbline.plans import cycles
from kerbline.queries.trial import create_sandbox_warehouse, warehouse_with_stale_cycles
from kerbline.sources.data_folder import DataFolder


def next_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deployment with its vehicle's next pickup time, or null if there is none."""
    data = DataFolder(spark, data_dir)
    return cycles.with_pickup_time(cycles.cycle_starts(data.deployments), data.pickups)


def rank_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each deployment to its vehicle's next pickup, including ties."""
    data = DataFolder(spark, data_dir)
    return cycles.join_next_pickups(data.deployments, data.pickups)


def attach_qr_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each deployment to every QR code ever assigned to its vehicle."""
    data = DataFolder(spark, data_dir)
    return cycles.with_qr_codes(cycles.cycle_starts(data.deployments), data.pickups)


def project_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rows of a cycle table rebuild without writing them."""
    data = DataFolder(spark, data_dir)
    return cycles.deployment_cycles(data.deployments, data.pickups)


def assign_cycle_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rebuilt cycle table with its surrogate keys, which are unique but arbitrary."""
    warehouse = create_sandbox_warehouse(DataFolder(spark, data_dir))
    rebuild_cycles(warehouse)
    return warehouse.cycles.read()


def overwrite_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cycle table after loading the staged tasks and running a full rebuild."""
    warehouse = warehouse_with_stale_cycles(DataFolder(spark, data_dir))
    rebuild_cycles(warehouse)
    return warehouse.cycles.read().drop("id")
