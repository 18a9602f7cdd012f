"""Every ready-made query by name. Each takes a session and the folder of a capture."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = [
    "ingest",
    "marts",
    "plans",
    "streaming",
    "analytics",
    "audits",
    "spatial",
    "models",
]


def get_package_queries(package: str) -> dict[str, Query]:
    """The public functions that a package's ``queries`` module defines."""
    module = import_module(f"docklens.{package}.queries")
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and inspect.getmodule(value) is module
        and name[0] != "_"
    }


def get_all_queries() -> dict[str, Query]:
    return {
        name: query
        for each in PACKAGES
        for name, query in get_package_queries(each).items()
    }
