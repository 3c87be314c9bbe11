"""Registry of the predefined queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelflake.queries import (
    audits,
    bronze,
    dashboard,
    gold,
    incremental,
    procurement,
    segments,
    silver,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            bronze,
            silver,
            gold,
            audits,
            segments,
            dashboard,
            procurement,
            incremental,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
