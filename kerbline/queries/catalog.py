"""Look up queries and their reference SQL by name."""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from kerbline.queries import (
    audits,
    codes,
    cycle_steps,
    cycles,
    earnings,
    import_steps,
    imports,
    maps,
    models,
    operations,
    report_steps,
    reports,
    streams,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    imports,
    cycles,
    reports,
    upkeep,
    audits,
    codes,
    operations,
    earnings,
    maps,
    models,
    streams,
    import_steps,
    cycle_steps,
    report_steps,
)

_SQL_FOLDER = resources.files(__package__) / "sql"


def all_queries() -> dict[str, Query]:
    """Return all query functions keyed by name, in module order."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and inspect.getmodule(function) is module
        and name[0] != "_"
    }


def has_sql(name: str) -> bool:
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def load_sql(name: str) -> str:
    """Load a query's reference SQL as a single DuckDB statement over the input tables.

    Each ``{{other}}`` placeholder is expanded recursively into a subquery from ``sql/other.sql``.
    """
    statement = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{([\w/]+)\}\}", lambda match: f"(\n{load_sql(match[1])})", statement
    )
