"""Registry of the built-in queries and jobs."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from readnext.plans import (
    classification,
    content,
    embeddings,
    evaluation,
    factorization,
    ingestion,
    popularity,
    preparation,
    serving,
    streams,
    supplied,
)

_MODULES = (
    preparation,
    ingestion,
    popularity,
    content,
    embeddings,
    factorization,
    supplied,
    evaluation,
    serving,
    classification,
    streams,
)


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
