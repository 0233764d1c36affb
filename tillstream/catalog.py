"""Registry of queries by name. Each takes a SparkSession and a directory of exported tables and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tillstream.learning import queries as learning
from tillstream.plans import queries as plans
from tillstream.reports import queries as reports
from tillstream.streaming import queries as streaming


def _public_functions(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


# Reports are read-only, so they also accept live warehouse tables in place of the export directory.
REPORTS = _public_functions(reports, learning)
QUERIES = {**_public_functions(streaming, plans), **REPORTS}
