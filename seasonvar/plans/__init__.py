"""Registry of analyses. Each takes a SparkSession and an input folder, and returns a DataFrame.

Analyses that write files or store state use a new path in the cluster's shared directory.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from seasonvar.plans import (
    climate,
    clusters,
    core,
    exports,
    histories,
    quality,
    steps,
    streams,
    updates,
    variability,
)

Analysis = Callable[[SparkSession, str], DataFrame]


def get_analyses() -> dict[str, Analysis]:
    """Return all analysis functions, keyed by name."""
    report_modules = (exports, quality, variability, climate, histories, clusters)
    modules = (core, *report_modules, updates, streams, steps)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
