"""Discovery of the standard queries by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

QUERY_DOMAINS = (
    "reporting",
    "audience",
    "etl",
    "alerting",
    "experiments",
    "purchases",
    "acquisition",
    "pricing",
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each domain's ``queries`` module, keyed by name."""
    modules = (
        import_module(f"{__package__}.{domain}.queries") for domain in QUERY_DOMAINS
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
