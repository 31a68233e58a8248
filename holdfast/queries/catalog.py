"""Registry of all queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from holdfast.queries import (
    behaviour,
    customers,
    learning,
    loading,
    nightly,
    operations,
    quality,
    reports,
    retention,
    scores,
    streams,
)

MODULES = (
    nightly,
    operations,
    loading,
    streams,
    reports,
    scores,
    retention,
    behaviour,
    customers,
    quality,
    learning,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
