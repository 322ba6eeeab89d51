"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from keytally.queries import (
    archive,
    audits,
    backfills,
    estimates,
    lexicon,
    matching,
    positions,
    ranking,
    reports,
    topics,
    uploads,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    reports,
    matching,
    ranking,
    archive,
    uploads,
    lexicon,
    audits,
    positions,
    estimates,
    topics,
    backfills,
)


def get_all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's DuckDB reference SQL, or None if the query has no exact result."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
