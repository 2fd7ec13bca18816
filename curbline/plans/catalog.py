"""Registry of named queries, used by the CLI and tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from curbline.plans import (
    clusters,
    deliveries,
    distances,
    durations,
    features,
    forest,
    linear,
    preparation,
    streams,
    zones,
)

QUERY_MODULES = (
    deliveries,
    preparation,
    durations,
    distances,
    zones,
    clusters,
    features,
    linear,
    forest,
    streams,
)

Query = Callable[..., DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in ``QUERY_MODULES`` by name, in definition order."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
