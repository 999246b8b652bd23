"""Named queries: functions that take a SparkSession and an input directory and return a DataFrame.

Queries that run a batch or streaming job create a new warehouse in the shared scratch directory
and return the data written to it.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans import (
    alerts,
    forecasts,
    history,
    indicators,
    ingestion,
    market,
    operations,
    quality,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    ingestion,
    indicators,
    history,
    quality,
    alerts,
    forecasts,
    market,
    operations,
    streams,
)


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
