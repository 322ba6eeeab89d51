"""Approximations from mergeable, bounded-size sketches, where exact results need a large shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    spark_partition_id,
    xxhash64,
)

from keytally.functions.names import get_parent_folder
from keytally.functions.scalars import total, to_utc_date
from keytally.functions.text import fold_case
from keytally.keywords import create_keywords_df
from keytally.operators.counting import unpivot_hits, with_hits
from keytally.operators.reports import dominant_report
from keytally.operators.tokens import tokenize

# 2^14 HyperLogLog registers: at most 16 kB per sketch, with a standard error of 0.8%.
HLL_BITS = 14

WHOLE_CORPUS_LABEL = "all"

# Per-task frequent-item sketches are first merged in this many groups, rather than all in one task.
NUM_MERGE_GROUPS = 256


def _tokenize_lowercase(corpus: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    return tokenize(corpus.withColumn("text", fold_case("text")), keep_cols)


def approx_vocabulary(corpus: DataFrame) -> DataFrame:
    """Return exact `n_tokens` and estimated `n_distinct` lowercase tokens, per folder and for 'all'."""
    folder_sketches = (
        _tokenize_lowercase(
            corpus.withColumn("folder", get_parent_folder("doc")), ["folder"]
        )
        .groupBy("folder")
        .agg(
            count("*").alias("n"),
            hll_sketch_agg(xxhash64("token"), HLL_BITS).alias("sketch"),
        )
    )
    default_row = corpus.sparkSession.range(1).select(
        lit(WHOLE_CORPUS_LABEL), lit(0), lit(None)
    )
    return (
        folder_sketches.withColumn(
            "folder", explode(array("folder", lit(WHOLE_CORPUS_LABEL)))
        )
        .union(default_row)
        .groupBy("folder")
        .agg(
            F.sum("n").alias("n_tokens"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("n_distinct"),
        )
    )


def approx_frequent_tokens(corpus: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Find the lowercase tokens that make up at least `1 / inverse_support` of all `n_total` tokens.

    A Misra-Gries sketch gives an `n_estimate` that never undercounts, and overcounts by less than half
    of that threshold. No frequent token is missed, and none below half the threshold is reported.
    """
    # The error of a sketch that tracks m items is at most 3.5 / m of the total.
    max_items_tracked = 8 * inverse_support
    sketch = (
        _tokenize_lowercase(corpus, [])
        .withColumn("merge_group", spark_partition_id() % NUM_MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(token, {max_items_tracked})").alias(
                "sketch"
            ),
            count("*").alias("n"),
        )
        # Grouping by a constant yields no rows for an empty corpus, where a global aggregate would fail.
        .groupBy(lit(WHOLE_CORPUS_LABEL))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
            F.sum("n").alias("n_total"),
        )
    )
    top_tokens = expr(f"approx_top_k_estimate(sketch, {2 * inverse_support})")
    return sketch.select(
        inline(top_tokens).alias("token", "n_estimate"), "n_total"
    ).filter(col("n_estimate") * inverse_support >= col("n_total"))


def approx_count_quantiles(
    counts: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate each keyword's hit count at each percentile `pct` of the `n_docs` that contain it."""
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx("n", fractions, math.ceil(1 / rank_error))
    by_percentile = map_from_arrays(
        lit(list(percentiles)).cast("array<bigint>"), estimates
    )
    return (
        counts.groupBy("keyword")
        .agg(count("*").alias("n_docs"), by_percentile.alias("by_percent"))
        .select("keyword", "n_docs", explode("by_percent").alias("pct", "n_estimate"))
        .select("keyword", "pct", "n_docs", "n_estimate")
    )


def build_reach_sketches(uploads: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Build an HLL `sketch` of documents with a matching upload, per `keyword` and UTC `change_date`."""
    dated_uploads = uploads.select(
        "doc", to_utc_date("modified_at").alias("change_date"), "body"
    )
    return (
        unpivot_hits(with_hits(dated_uploads, keywords, text="body"), keywords)
        .groupBy("keyword", "change_date")
        .agg(hll_sketch_agg(xxhash64("doc"), HLL_BITS).alias("sketch"))
    )


def keyword_reach(sketches: DataFrame) -> DataFrame:
    """Estimate daily (`docs_that_day`) and cumulative (`docs_so_far`) distinct documents per keyword.

    The input may contain several sketches for the same keyword and day.
    """
    daily = sketches.groupBy("keyword", "change_date").agg(
        hll_union_agg("sketch").alias("sketch")
    )
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("keyword").orderBy("change_date")
    )
    return daily.select(
        "keyword",
        "change_date",
        hll_sketch_estimate("sketch").alias("docs_that_day"),
        hll_sketch_estimate(cumulative_sketch).alias("docs_so_far"),
    )


def sample_documents(corpus: DataFrame, n_buckets: int, seed: int = 0) -> DataFrame:
    """Keep all rows of one in `n_buckets` documents, sampled deterministically by hashing the name."""
    return corpus.filter(pmod(xxhash64(lit(seed), "doc"), lit(n_buckets)) == 0)


def sampled_dominant_report(
    corpus: DataFrame, keywords: Sequence[str], n_buckets: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate the dominant-keyword report from a sample of one in `n_buckets` documents.

    `n_sampled` counts the sampled documents in which the keyword is dominant, and `n_estimate`
    extrapolates that count to the whole corpus.
    """
    sample_report = dominant_report(sample_documents(corpus, n_buckets, seed), keywords)
    return (
        sample_report.unionByName(
            create_keywords_df(corpus.sparkSession, keywords), allowMissingColumns=True
        )
        .groupBy("keyword")
        .agg(total("n_docs").alias("n_sampled"))
        .withColumn("n_estimate", col("n_sampled") * n_buckets)
    )
