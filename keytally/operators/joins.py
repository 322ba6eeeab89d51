"""Join helpers for skewed join keys and for tables that may be too large to broadcast."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_or,
    broadcast,
    coalesce,
    col,
    explode,
    getbit,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from keytally.functions.scalars import bit_mask, total

MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# Bitmap filter size in 64-bit words: 32 MB, with about a 10% false positive rate at 30 million keys.
FILTER_WORDS = 1 << 22

# Number of salt buckets, which caps how many tasks the rows of one join key are distributed across.
SALTS = 1024

_VALUE_BYTES = 16


def _bytes(value: Column, kind: DataType) -> Column:
    """Return a conservative estimate of a value's in-memory size in a broadcast table."""
    base_bytes = lit(_VALUE_BYTES).cast("long")
    if isinstance(kind, StructType):
        return sum(_bytes(value[field.name], field.dataType) for field in kind)
    if isinstance(kind, ArrayType):
        array_bytes = aggregate(
            value, base_bytes, lambda acc, x: acc + _bytes(x, kind.elementType)
        )
        return coalesce(array_bytes, base_bytes)
    if isinstance(kind, StringType | BinaryType):
        return coalesce(base_bytes + octet_length(value), base_bytes)
    return base_bytes


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether `rows` is small enough to broadcast. Triggers an action, so materialize it first."""
    row_bytes = sum(_bytes(col(field.name), field.dataType) for field in rows.schema)
    return rows.agg(total(row_bytes)).first()[0] <= MAX_BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if `fits_broadcast` is true. Use `lookup` instead if keys may be skewed."""
    return broadcast(rows) if fits_broadcast(rows) else rows


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    spread: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join, salting `rows` by `spread` to distribute skewed keys across tasks.

    Each row of `table` is replicated only for the salts that occur with its key, so rare keys add no
    overhead. `spread` can be any value that varies among rows with the same join key.
    """
    salted = rows.withColumn("_salt", pmod(xxhash64(spread), lit(SALTS)))
    replicated = table.join(salted.select(*on, "_salt").distinct(), list(on))
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    spread: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join `rows` to a materialized table, broadcasting it if it fits and using `salted_join` if not."""
    if fits_broadcast(table):
        return rows.join(broadcast(table), list(on), how)
    return salted_join(rows, table, on, spread, how)


def with_group_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    spread: Column | str,
    aggregations: Mapping[str, Column],
    having: Column | None = None,
) -> DataFrame:
    """Add group-level aggregates to each row, keeping only the groups that satisfy `having`.

    A window function would process each whole group in one task. This uses partial aggregation and
    records which of 64 salts occur in each group, so its totals are replicated only for those salts.
    Rows with a null in `group_cols` are dropped.
    """
    salted = rows.withColumn("_salt", pmod(xxhash64(spread), lit(64)).cast("int"))
    group_totals = salted.groupBy(*group_cols).agg(
        bit_or(bit_mask(col("_salt"))).alias("_salt"),
        (lit(True) if having is None else having).alias("_wanted"),
        *(expr.alias(name) for name, expr in aggregations.items()),
    )
    salts = F.filter(sequence(lit(0), lit(63)), lambda salt: getbit("_salt", salt) == 1)
    replicated = group_totals.filter("_wanted").withColumn("_salt", explode(salts))
    return salted.join(replicated, [*group_cols, "_salt"]).drop("_salt", "_wanted")


def _screened(
    rows: DataFrame, keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches using a fixed-size bitmap filter."""
    key_hash = xxhash64(*on)
    word_index = pmod(shiftright(key_hash, 6), lit(FILTER_WORDS))
    bitmap = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask(key_hash)).alias("_bits")
    )
    joined = rows.withColumn("_word", word_index).join(
        broadcast(bitmap), "_word", "left"
    )
    may_match = coalesce("_bits", lit(0)).bitwiseAND(bit_mask(key_hash)) != 0
    return joined.filter(may_match).select(*rows.columns), joined.filter(
        ~may_match
    ).select(*rows.columns)


def without_keys(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Anti-join large rows against `keys` without shuffling the majority that do not match.

    If `keys` is too large to broadcast, a bitmap of the key hashes is broadcast instead. Only rows
    that pass the bitmap filter go through the exact join.
    """
    keys = keys.select(*on)
    if fits_broadcast(keys):
        return rows.join(broadcast(keys), list(on), "left_anti").select(*rows.columns)
    candidates, unmatched = _screened(rows, keys, on)
    return unmatched.unionByName(candidates.join(keys, list(on), "left_anti"))


def semi_join_keys(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Semi-join large rows against `keys`. As in `without_keys`, most non-matches are not shuffled."""
    keys = keys.select(*on)
    if fits_broadcast(keys):
        return rows.join(broadcast(keys), list(on), "left_semi").select(*rows.columns)
    candidates, _ = _screened(rows, keys, on)
    return candidates.join(keys, list(on), "left_semi").select(*rows.columns)
