"""Catalog of all predefined queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from itemflow.queries import (
    estimates,
    history,
    items,
    listings,
    models,
    quality,
    requests,
    seeds,
    streams,
    upkeep,
)

_MODULES = (
    items,
    listings,
    seeds,
    requests,
    upkeep,
    history,
    quality,
    estimates,
    models,
    streams,
)


def all_queries() -> list[Callable[..., DataFrame]]:
    """Return the public functions of the query modules in definition order."""
    return [
        member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    ]
