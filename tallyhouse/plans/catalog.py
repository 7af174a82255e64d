"""Catalog of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

AREAS = ("lake", "warehouse", "reports", "journal", "purchasing", "mail", "insights")


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return each area's public ``(spark, data_dir, ...) -> DataFrame`` functions by name."""
    modules = (import_module(f"{__package__}.{area}.queries") for area in AREAS)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_") and _is_query(inspect.signature(function))
    }


def writes_output(query: Callable[..., DataFrame]) -> bool:
    """Return whether a query accepts an ``output_dir`` for writing tables or reports."""
    return "output_dir" in inspect.signature(query).parameters


def _is_query(signature: inspect.Signature) -> bool:
    has_query_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return has_query_params and signature.return_annotation is DataFrame
