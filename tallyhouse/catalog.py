"""Query discovery. A query is a public ``(spark, data_dir) -> DataFrame`` function."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = (
    "models",
    "plans",
    "quality",
    "reports",
    "risk",
    "sketches",
    "sources",
    "streaming",
)


def find_queries() -> dict[str, Query]:
    """Return all queries keyed by name. New queries are discovered automatically."""
    queries = {}
    for package in (
        importlib.import_module(f"tallyhouse.{name}") for name in _QUERY_PACKAGES
    ):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, member in vars(importlib.import_module(module.name)).items():
                if (
                    inspect.isfunction(member)
                    and not name.startswith("_")
                    and _is_query(member)
                ):
                    queries[name] = member
    return dict(sorted(queries.items()))


def _is_query(func: Callable) -> bool:
    signature = inspect.signature(func)
    required_params = [
        name for name, p in signature.parameters.items() if p.default is p.empty
    ]
    return (
        required_params == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )
