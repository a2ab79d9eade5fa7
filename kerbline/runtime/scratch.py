"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from kerbline.runtime.folder import TemporaryFolder
from kerbline.runtime.sizes import is_tiny

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[str, TemporaryFolder] = {}
_scope_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scope_folder", default=None
)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new location under ``spark.checkpoint.dir``.

    It lasts until the enclosing ``scratch_scope`` ends, or else until the application does.
    """
    folder = _scope_folder.get() or _application_folder(spark)
    return f"{folder.location}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this block's scratch data on exit. Its DataFrames must not be used afterwards."""
    folder = TemporaryFolder(spark, _scratch_root(spark))
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def materialize(df: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and return a DataFrame that reads it back.

    This truncates the lineage without storing data on an executor. Unlike a checkpoint, the table
    supports column pruning and gives the optimizer accurate size statistics.

    Args:
        reader: The session used to read the table back. Defaults to the session of ``df``.
    """
    spark = reader or df.sparkSession
    path = scratch_path(spark, "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Materialize ``df`` and compute global ``aggregates`` in the same pass, returning both."""
    metrics = {f"value_{i}": agg for i, agg in enumerate(aggregates)}
    obs = Observation()
    result = materialize(
        df.observe(obs, *(agg.alias(name) for name, agg in metrics.items()))
    )
    return result, [obs.get[name] for name in metrics]


def materialize_if_needed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for reuse, unless it is small enough that recomputing it is cheaper."""
    return df if is_tiny(df) else materialize(df)


def _application_folder(spark: SparkSession) -> TemporaryFolder:
    root = _scratch_root(spark)
    if root not in _application_folders:
        _application_folders[root] = TemporaryFolder(spark, root)
    return _application_folders[root]


def _scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()
