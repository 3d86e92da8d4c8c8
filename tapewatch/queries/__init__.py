"""Predefined queries that each run one job or operator on a data directory with default settings.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that publish tables write
to a new scratch directory and read the result back. To persist the tables, call the job directly
or use the CLI.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tapewatch.queries import (
    abuse,
    audits,
    ingestion,
    learning,
    maintenance,
    markets,
    monitors,
    reporting,
    reviewing,
    rules,
    summaries,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    ingestion,
    reporting,
    reviewing,
    audits,
    maintenance,
    rules,
    abuse,
    markets,
    summaries,
    monitors,
    learning,
)


def catalog() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
