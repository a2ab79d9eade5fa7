"""DataFrame size estimates from optimizer statistics, without running a Spark job."""

import math

from pyspark.sql import DataFrame, SparkSession

TINY_BYTES = 4 * 1024**2


def is_tiny(df: DataFrame) -> bool:
    """Return whether ``df`` is too small to justify the overhead of an extra Spark job."""
    return estimated_bytes(df) <= TINY_BYTES


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the auto-broadcast join threshold."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def estimate_task_count(spark: SparkSession, total_bytes: int) -> int:
    """Return the task count that keeps each task within ``spark.sql.files.maxPartitionBytes``."""
    return math.ceil(total_bytes / spark._jconf.filesMaxPartitionBytes())


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, which is very large if the size is unknown."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
