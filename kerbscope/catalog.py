"""The named queries: every public function in the ``queries`` module of a subject package."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    "sources",
    "cleaning",
    "validation",
    "features",
    "offenders",
    "hotspots",
    "network",
    "scoring",
    "patrols",
    "activity",
    "dashboard",
    "plans",
    "incremental",
    "streaming",
    "models",
)


def get_named_queries() -> dict[str, Query]:
    """Each query by name. All take a session and the folder of a ``Dataset``."""
    modules = (
        import_module(f"kerbscope.{subject}.queries") for subject in QUERY_PACKAGES
    )
    return {
        name: value
        for module in modules
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }
