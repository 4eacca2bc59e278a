"""Predefined jobs over a folder of the standard tables. Each takes ``(spark, folder)`` and returns a DataFrame.

They show how to compose the operators and stages. Jobs write their output to a new folder under
``spark.checkpoint.dir``; call the stages in ``tabprep.plans`` and ``tabprep.streaming`` to choose the output path.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tabprep.queries import (
    checks,
    deliveries,
    documents,
    monitoring,
    preparation,
    profiling,
    scoring,
    streams,
    training,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all jobs, keyed by name."""
    return {
        name: function
        for module in (
            deliveries,
            documents,
            profiling,
            checks,
            preparation,
            training,
            scoring,
            monitoring,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
