"""Streaming queries that maintain the top rides and serve report requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.operators.ranking import top_per_group
from kerbline.operators.slices import skew_join
from kerbline.plans.documents import report_document
from kerbline.plans.report import (
    NOT_FOUND,
    OK,
    MAX_REPORT_ITEMS,
    ride_revenue_order,
    get_current_cycles,
    filter_by_codes,
    list_size,
    get_top_rides,
)
from kerbline.runtime.scratch import materialize
from kerbline.schemas import INT, NUMBER, REPORT_REQUEST_SCHEMA, TEXT, TIME, make_struct
from kerbline.sources.tables import InsertOnlyTable, VersionedTable
from kerbline.streaming.live import LiveTable, for_each_batch

TOP_RIDE_SCHEMA = make_struct(
    qr_code=TEXT, revenue_rank=INT, ride_id=TEXT, time_ride_start=TIME, revenue=NUMBER
)
RESPONSE_SCHEMA = make_struct(
    REPORT_REQUEST_SCHEMA,
    status=TEXT,
    ride_items=INT,
    deployment_items=INT,
    revenue=NUMBER,
    document=TEXT,
)


def maintain_top_rides(
    rides: DataFrame,
    cycles: DataFrame,
    folder: str,
    interval: str | None = None,
    n: int = MAX_REPORT_ITEMS,
) -> LiveTable:
    """Maintain the top ``n`` rides by revenue in each QR code's latest cycle, given static cycles.

    The overall top rides are a subset of the stored top rides plus the batch's top rides, so the
    output table is the only state needed.
    """
    table = VersionedTable(
        rides.sparkSession, folder, TOP_RIDE_SCHEMA, ["qr_code", "revenue_rank"]
    )
    current_cycles = materialize(get_current_cycles(cycles))
    codes = current_cycles.select("deployment_task_id", "qr_code")

    def merge_batch(batch: DataFrame, _: int) -> None:
        batch_top = materialize(
            get_top_rides(current_cycles, batch, n)
            .join(codes, "deployment_task_id")
            .select(
                "qr_code",
                "ride_id",
                "time_ride_start",
                F.col("gross_amount").alias("revenue"),
            )
        )
        stored_top = filter_by_codes(table.read(), batch_top).select(*batch_top.columns)
        # Deduplicate because a replayed batch's top rides appear on both sides of the union.
        candidates = batch_top.union(stored_top).dropDuplicates(["qr_code", "ride_id"])
        top_rides = top_per_group(
            candidates, ["qr_code"], ride_revenue_order("revenue"), n, "revenue_rank"
        )
        table.upsert(top_rides)

    return LiveTable(for_each_batch(rides, merge_batch, folder, interval), table.read)


def serve_request_stream(
    requests: DataFrame,
    reports: VersionedTable,
    folder: str,
    interval: str | None = None,
) -> LiveTable:
    """Write one response per request: a status and, if it is "ok", the report and its summary.

    Each batch is served from the version of the reports table that is current when it runs.
    """
    response_table = InsertOnlyTable(
        requests.sparkSession, folder, RESPONSE_SCHEMA, ["request_id"]
    )

    def serve_batch(batch: DataFrame, _: int) -> None:
        summaries = _summarize_reports(filter_by_codes(reports.read(), batch))
        new_requests = response_table.unseen(batch).distinct()
        responses = skew_join(
            new_requests,
            summaries,
            "qr_code",
            "left",
            split_by=["request_id"],
            like=batch,
        )
        response_table.append(responses.fillna(NOT_FOUND, "status"))

    return LiveTable(
        for_each_batch(requests, serve_batch, folder, interval), response_table.read
    )


def _summarize_reports(reports: DataFrame) -> DataFrame:
    amounts = F.array_compact("rides.revenue")
    revenue = F.aggregate(amounts, F.lit(0.0), lambda acc, amount: acc + amount)
    metrics = {
        "ride_items": list_size("rides"),
        "deployment_items": list_size("deployments"),
        "revenue": F.coalesce(revenue, F.lit(0.0)),
    }
    return reports.select(
        "qr_code",
        "status",
        *(
            F.when(F.col("status") == OK, metric).alias(name)
            for name, metric in metrics.items()
        ),
        report_document().alias("document"),
    )
