"""Registry of queries, keyed by name."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from airshed.queries import (
    analyses,
    checks,
    enrichment,
    estimates,
    geography,
    loading,
    models,
    payloads,
    reports,
    runs,
    streams,
    transforms,
)

_MODULES = (
    payloads,
    models,
    transforms,
    enrichment,
    checks,
    reports,
    geography,
    analyses,
    estimates,
    loading,
    runs,
    streams,
)


@dataclass(frozen=True)
class Query:
    """A query function, the first line of its docstring, and its reference SQL, if any."""

    run: Callable[[SparkSession, str], DataFrame]
    summary: str
    sql: str | None


QUERIES = {
    name: Query(
        member,
        inspect.getdoc(member).splitlines()[0],
        getattr(module, f"{name.upper()}_SQL", None),
    )
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
