"""Predefined plans that run the jobs and reports on the plant's tables.

Every plan is a function of ``(spark, data_dir)`` that returns a DataFrame. ``data_dir`` contains
one ``<table>.parquet`` per table. Plans that write do so in a ``Sandbox``, so they can test a
load at full scale without touching a production table. Most plans have a matching ``*_SQL``
constant with the equivalent query in plain DuckDB SQL; the tests compare the two results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def all_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all plans in this package, keyed by name."""
    submodules = pkgutil.iter_modules(__path__, f"{__name__}.")
    return {
        name: function
        for module in (
            importlib.import_module(module_info.name) for module_info in submodules
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if name[0] != "_"
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
