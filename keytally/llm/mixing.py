"""Mix sources to target weights by upsampling and downsampling their documents.

Uses only built-in Spark expressions. Only per-source partial sums are shuffled, unless there are
too many sources to broadcast their sampling rates.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    explode,
    floor,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    shiftrightunsigned,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from keytally.functions.scalars import total
from keytally.llm.documents import pack_documents, unpack_documents
from keytally.operators.joins import lookup
from keytally.operators.ordering import with_running_total
from keytally.sources.scratch import materialize

# Weights keyed by source name, or a sequence assigned round-robin to the sorted sources.
SourceWeights = Mapping[str | None, float] | Sequence[float]


def word_count(text: Column | str = "text") -> Column:
    """Count words delimited by space, tab, LF, VT, FF or CR. Null text counts as 0."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def _source_key(source: Column) -> Column:
    """Build a non-null join key that sorts sources by code point, with nulls last."""
    return coalesce(concat(lit("0"), source.cast("string")), lit("1")).alias(
        "source_key"
    )


def _with_source_weights(sources: DataFrame, weights: SourceWeights) -> DataFrame:
    """Add a `weight` column with each source's weight."""
    if isinstance(weights, Mapping):
        source_keys = array(*(_source_key(lit(name)) for name in weights))
        weight_map = map_from_arrays(
            source_keys, lit([float(weight) for weight in weights.values()])
        )
        return sources.withColumn(
            "weight", zeroifnull(try_element_at(weight_map, "source_key"))
        )
    numbered = with_running_total(
        sources.withColumn("mix", lit(0)), "mix", "source_key", lit(1)
    )
    weight_index = ((col("running_total") - 1) % len(weights)).cast("int")
    weight = lit([float(weight) for weight in weights])[weight_index]
    return materialize(
        numbered.select(*sources.columns, weight.alias("weight")), "weights"
    )


def _compute_target_size(sources: DataFrame, budget: float, max_repeats: int) -> Column:
    """Compute each source's share of the budget, redistributing capped sources' excess by weight."""
    size = col("source_size")
    weight = col("weight")
    max_size = size * max_repeats
    size_per_weight, allocation = 0.0, lit(0.0)
    while True:
        is_capped = max_size <= allocation
        corpus_size, capped_size, uncapped_weight = sources.agg(
            total(size),
            total(when(is_capped, max_size)),
            total(when(~is_capped, weight)),
        ).first()
        remaining = float(budget * corpus_size - capped_size)
        if not uncapped_weight or remaining / uncapped_weight <= size_per_weight:
            return least(allocation, max_size.cast("double"))
        size_per_weight = remaining / uncapped_weight
        allocation = weight * remaining / uncapped_weight


def build_mixing_plan(
    documents: DataFrame,
    weights: SourceWeights = (1, 2, 3),
    size: Column | None = None,
    budget: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return `(document, size, source_size, target, rate, copies)` for each input row.

    The input must have `doc_id` and `source` columns. `document` holds the original row, and `size`
    is its token count, which defaults to the word count of `text`. A total of `budget` times the
    corpus size is allocated to the sources by weight. Each `target` is capped at `max_repeats` times
    the source's size, and the excess is redistributed to the other sources. A document gets
    `floor(rate)` copies, plus one if a seeded hash falls below the fractional part of the rate, so
    results are deterministic regardless of partitioning.

    A sequence of weights is assigned round-robin to the sources in code point order. With a mapping,
    omitted sources get weight 0. Null is treated as a separate source that sorts last. Null text has
    size 0, and a source of size 0 has rate 0. Duplicate rows are each counted and get the same number
    of copies. Empty input returns no rows.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, budget, max_repeats) < 0:
        raise ValueError(
            "a mix needs weights, and no weight, budget or limit may be negative"
        )
    size = word_count() if size is None else zeroifnull(size).cast("long")
    packed = pack_documents(
        documents, "doc_id", _source_key(col("source")), size.alias("size")
    )

    source_sizes = packed.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    sources = _with_source_weights(materialize(source_sizes, "sources"), weights)
    target = _compute_target_size(sources, budget, max_repeats)
    rate = zeroifnull(try_divide(target, "source_size"))
    rates = sources.select(
        "source_key", "source_size", target.alias("target"), rate.alias("rate")
    )

    row_hash = xxhash64(lit(seed), "doc_id", "source_key", "size")
    uniform_sample = shiftrightunsigned(row_hash, 11) / 2.0**53
    copies = floor("rate") + (uniform_sample < col("rate") % 1).cast("long")
    return lookup(packed, rates, ["source_key"], spread="doc_id").select(
        "document", "size", "source_size", "target", "rate", copies.alias("copies")
    )


def mix_sources(
    documents: DataFrame, weights: SourceWeights = (1, 2, 3), **options
) -> DataFrame:
    """Return each row, with all its columns, as many times as `build_mixing_plan` specifies."""
    plan = build_mixing_plan(documents, weights, **options)
    explode_copies = explode(array_repeat(lit(0), col("copies").cast("int")))
    return unpack_documents(plan.select("document", explode_copies))
