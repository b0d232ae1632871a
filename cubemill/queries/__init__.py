"""Built-in queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` contains the input tables and is never modified. Queries that write data use a new
scratch warehouse under the cluster's shared directory. To use a persistent warehouse, call the
underlying function in :mod:`cubemill.plans` or :mod:`cubemill.streaming` directly.

Most queries have an accompanying ``.sql`` file with the equivalent SQL; see
:mod:`cubemill.queries.plain_sql`.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all built-in queries (the public functions of each subpackage), keyed by name."""
    subpackages = [
        importlib.import_module(module_info.name)
        for module_info in pkgutil.iter_modules(__path__, prefix=f"{__name__}.")
        if module_info.ispkg
    ]
    return {
        name: function
        for subpackage in subpackages
        for name, function in inspect.getmembers(subpackage, inspect.isfunction)
        if function.__module__ == subpackage.__name__ and not name.startswith("_")
    }
