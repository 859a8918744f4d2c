"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from papertone.plans import (
    estimates,
    formats,
    graphs,
    harvests,
    ingest,
    learned,
    records,
    sentiment,
    store,
    streams,
    words,
)

MODULES = (
    sentiment,
    words,
    ingest,
    harvests,
    records,
    formats,
    store,
    streams,
    estimates,
    graphs,
    learned,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules by name, in definition order."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
