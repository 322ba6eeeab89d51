"""General-purpose column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    date_from_unix_date,
    explode,
    floor,
    lit,
    transform,
    unix_seconds,
)

SECONDS_PER_DAY = 24 * 60 * 60


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`, avoiding recomputation in lambda expressions."""
    return transform(array(value), lambda x: func(x))[0]


def prevent_inlining(value: Column) -> Column:
    """Wrap a `withColumn` expression so downstream filters cannot inline and recompute it."""
    return explode(array(value))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at `position` (modulo 64) set."""
    return call_function(
        "shiftleft", lit(1).cast("long"), position.bitwiseAND(63).cast("int")
    )


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
