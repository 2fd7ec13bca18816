"""DuckDB SQL versions of the exact (non-approximate) queries, used to cross-check the Spark code.

``NAME.sql`` implements the named query over views named after the input tables. It may use the
definitions in ``_shared.sql``.
"""

from importlib.resources import files


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL implementation."""
    names = (
        entry.name
        for entry in files(__name__).iterdir()
        if not entry.name.startswith("_")
    )
    return sorted(name.removesuffix(".sql") for name in names)


def get_query_sql(name: str) -> str:
    """Return a self-contained SQL statement for the named query."""
    shared_sql, query_sql = (
        files(__name__).joinpath(f"{stem}.sql").read_text()
        for stem in ("_shared", name)
    )
    return f"{shared_sql}SELECT * FROM (\n{query_sql})"
