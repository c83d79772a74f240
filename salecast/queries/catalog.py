"""Registry of the predefined queries, keyed by name."""

from __future__ import annotations

import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame

from salecast.queries import (
    companies,
    daily,
    evaluation,
    features,
    forecast,
    ingest,
    market,
    refresh,
    streams,
    training,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        ingest,
        market,
        daily,
        companies,
        features,
        training,
        evaluation,
        forecast,
        refresh,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def get_query_sql(name: str) -> str | None:
    """Return the reference SQL for a query, or ``None`` if it has none."""
    return getattr(sys.modules[QUERIES[name].__module__], f"{name.upper()}_SQL", None)
