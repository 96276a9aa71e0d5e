"""Discovery of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from repocensus.plans import (
    campaign,
    corpus,
    estimates,
    index_steps,
    indexes,
    landing,
    logs,
    rules,
    streams,
    upkeep,
)

PLAN_MODULES = (
    indexes,
    index_steps,
    landing,
    logs,
    corpus,
    rules,
    campaign,
    upkeep,
    streams,
    estimates,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: member
        for module in PLAN_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
