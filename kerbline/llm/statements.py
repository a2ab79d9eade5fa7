"""DuckDB reference SQL that defines the expected results of some of the queries."""

from importlib import resources


def get_reference_sql(query_name: str) -> str:
    """Return the SQL over the ``documents`` table whose result the named query must match."""
    return (resources.files(__package__) / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )
