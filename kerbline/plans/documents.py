"""Serialize reports as client-facing JSON documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.numbers import float_text
from kerbline.functions.times import format_iso_timestamp
from kerbline.plans.report import OK


def to_json(value: Column) -> Column:
    """Serialize a column to JSON, preserving null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"})


def client_ride(ride: Column) -> Column:
    """Format a ride for clients, with no id and with revenue, distance and times as strings."""
    return F.struct(
        float_text(ride["revenue"]).alias("revenue"),
        float_text(ride["ride_distance"]).alias("ride_distance"),
        format_iso_timestamp(ride["time_ride_start"]).alias("time_ride_start"),
        format_iso_timestamp(ride["time_ride_end"]).alias("time_ride_end"),
        ride["start_point"].alias("start_point"),
        ride["end_point"].alias("end_point"),
    )


def client_deployment(deployment: Column) -> Column:
    return deployment.withField(
        "time_deployment", format_iso_timestamp(deployment["time_deployment"])
    )


def report_document() -> Column:
    """Serialize a report to JSON with one key per non-null array; null unless its status is "ok"."""

    def serialize_field(name: str, format_item: Callable[[Column], Column]) -> Column:
        return F.concat(F.lit(f'"{name}":'), to_json(F.transform(name, format_item)))

    rides = serialize_field("rides", client_ride)
    deployments = serialize_field("deployments", client_deployment)
    json_fields = F.concat_ws(",", rides, deployments)
    return F.when(F.col("status") == OK, F.concat(F.lit("{"), json_fields, F.lit("}")))


def to_export_lines(reports: DataFrame) -> DataFrame:
    """Serialize each "ok" report's QR code and document as a JSON line in the ``value`` column."""
    code_json = F.to_json(F.struct("qr_code"))
    json_prefix = F.left(code_json, F.length(code_json) - 1)
    line = F.concat(json_prefix, F.lit(',"document":'), report_document(), F.lit("}"))
    return reports.filter(F.col("status") == OK).select(line.alias("value"))


def parse_export(lines: DataFrame) -> DataFrame:
    """Parse exported JSON lines into the QR code, document string, and ride and deployment counts."""
    entries = lines.select(
        F.from_json("value", "qr_code string, document string").alias("entry")
    )
    document = F.from_json(
        "entry.document", "rides array<string>, deployments array<string>"
    )
    return entries.select(
        "entry.*",
        F.array_size(document["rides"]).alias("ride_items"),
        F.array_size(document["deployments"]).alias("deployment_items"),
    )
