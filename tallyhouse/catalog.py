"""Job registry: discovers functions taking (spark, source_dir) in each package's `jobs` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "bronze",
    "silver",
    "gold",
    "plans",
    "quality",
    "dimensions",
    "customers",
    "products",
    "estimates",
    "models",
    "streaming",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    modules = [import_module(f"tallyhouse.{package}.jobs") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }
