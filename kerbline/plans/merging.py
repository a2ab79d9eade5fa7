"""Insert-only merge of incoming rows into a base table, keeping the first row for each key.

Existing rows take precedence, and incoming rows are deduplicated by file name, then record number.
Rows are never updated or combined, so corrections are ignored and loads are idempotent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.geo import ride_km
from kerbline.functions.numbers import total
from kerbline.operators.joins import union_all, filter_new_rows
from kerbline.operators.ranking import first_per_group
from kerbline.operators.slices import skew_join
from kerbline.schemas import ORIGIN_SCHEMA, RIDES, Feed

LOAD_ORDER = ORIGIN_SCHEMA.fieldNames()


def to_stored_schema(df: DataFrame, feed: Feed) -> DataFrame:
    """Select the columns of the feed's stored schema, deriving ``distance`` for rides."""
    derived_columns = {"distance": ride_km()} if feed == RIDES else {}
    return df.withColumns(derived_columns).select(*feed.stored_schema.fieldNames())


def deduplicate_incoming(incoming_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the first incoming row for each key, in load order."""
    return first_per_group(incoming_df, [feed.key], LOAD_ORDER)


def get_rows_to_insert(
    incoming_df: DataFrame, stored_df: DataFrame, feed: Feed
) -> DataFrame:
    """Return the deduplicated incoming rows whose keys are not already stored."""
    return filter_new_rows(
        deduplicate_incoming(incoming_df, feed),
        stored_df,
        [feed.key],
        among=incoming_df,
    )


def preview_merge(
    incoming_df: DataFrame, stored_df: DataFrame, feed: Feed
) -> DataFrame:
    """Return the table as it would be after the merge, without derived columns."""
    inserts = get_rows_to_insert(incoming_df, stored_df, feed)
    return stored_df.select(*feed.columns).union(inserts.select(*feed.columns))


def summarize_merge(
    incoming_df: DataFrame, stored_df: DataFrame, feed: Feed
) -> DataFrame:
    """Count each file's distinct records that are inserted, already stored or duplicates by key."""
    records = incoming_df.select(feed.key, *LOAD_ORDER).distinct()
    key_counts = records.groupBy(feed.key, "file_name").agg(
        F.count("*").alias("records")
    )
    new_key_counts = filter_new_rows(
        key_counts, stored_df, [feed.key], among=incoming_df
    )
    first_file_per_key = new_key_counts.groupBy(feed.key).agg(
        F.min("file_name").alias("file_name")
    )
    counts = union_all(
        [
            key_counts.select("file_name", "records"),
            new_key_counts.select("file_name", F.col("records").alias("unseen")),
            first_file_per_key.select("file_name", F.lit(1).alias("added")),
        ]
    )
    return counts.groupBy(F.lit(feed.name).alias("feed"), "file_name").agg(
        total("records").alias("data_records"),
        total("added").alias("rows_added"),
        (total("records") - total("unseen")).alias("already_stored"),
        (total("unseen") - total("added")).alias("repeated_keys"),
    )


def find_ignored_corrections(
    incoming_df: DataFrame, stored_df: DataFrame, feed: Feed
) -> DataFrame:
    """Find incoming rows that differ from the row retained for their key, listing changed columns."""

    def tag_retained_rows(df: DataFrame, source: str) -> DataFrame:
        retained_row = F.struct(*feed.columns).alias("winner")
        return df.select(feed.key, retained_row, F.lit(source).alias("lost_to"))

    def name_if_changed(column: str) -> Column:
        return F.when(~F.col(column).eqNullSafe(F.col("winner")[column]), column)

    matched_df = stored_df.join(
        incoming_df.select(feed.key).distinct(), feed.key, "left_semi"
    )
    inserts = get_rows_to_insert(incoming_df, stored_df, feed)
    retained_df = tag_retained_rows(matched_df, "stored").union(
        tag_retained_rows(inserts, "staged")
    )
    return (
        skew_join(incoming_df, retained_df, feed.key, split_by=LOAD_ORDER)
        .select(
            F.lit(feed.name).alias("feed"),
            *LOAD_ORDER,
            F.col(feed.key).alias("key_value"),
            "lost_to",
            F.concat_ws(",", *map(name_if_changed, feed.columns)).alias(
                "changed_columns"
            ),
        )
        .filter(F.col("changed_columns") != "")
        .distinct()
    )
