"""Brute-force DuckDB SQL used to independently validate corpus queries that have exact results."""

from importlib.resources import files


def get_query_sql(name: str) -> str:
    """Return the SQL for the named query. It expects views named after the input tables."""
    return files(__name__).joinpath(f"{name}.sql").read_text()
