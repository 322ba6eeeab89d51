"""Skew-resistant window operations for groups that may be too large for one task.

A plain window sends a whole group to a single task. One signature can cover a third of all
documents, and one dump a third of all lines, so these operators split each group into blocks and
exchange only summaries between blocks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    when,
)

from keytally.sources.scratch import materialize


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Keep the first `limit` rows of each group and add their 1-based row number as `place`.

    Spark applies this limit within each task before the shuffle, so group size does not matter.
    """
    ranked = df.withColumn(
        "place", row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    )
    return ranked.filter(col("place") <= limit).withColumn(
        "place", col("place").cast("long")
    )


def _with_range_blocks(df: DataFrame, *order_by: str) -> DataFrame:
    """Range-partition the rows and add the partition ID as `block`.

    Block IDs increase with the sort order, and blocks are about equal in size regardless of skew.
    """
    return df.repartitionByRange(*order_by).withColumn("block", spark_partition_id())


def with_running_total(
    df: DataFrame, group_col: str, sort_key: str, weight: Column
) -> DataFrame:
    """Add the `running_total` of `weight` in `sort_key` order, plus `group_total` and `group_first`.

    `sort_key` must be unique within a group; `group_first` is its minimum in that group.
    """
    # Materialize the blocks so that their summaries and their rows use the same range boundaries.
    blocks = _with_range_blocks(df.withColumn("_weight", weight), group_col, sort_key)
    blocks = materialize(blocks, "blocks")

    group_window = Window.partitionBy(group_col)
    summaries = (
        blocks.groupBy(group_col, "block")
        .agg(F.sum("_weight").alias("_weight"), F.min(sort_key).alias("_first"))
        .select(
            group_col,
            "block",
            (
                F.sum("_weight").over(group_window.orderBy("block")) - col("_weight")
            ).alias("_offset"),
            F.sum("_weight").over(group_window).alias("group_total"),
            F.min("_first").over(group_window).alias("group_first"),
        )
    )
    block_cumsum = F.sum("_weight").over(
        Window.partitionBy(group_col, "block").orderBy(sort_key)
    )
    return (
        blocks.withColumn("running_total", block_cumsum)
        .join(summaries, [group_col, "block"])
        .withColumn("running_total", col("_offset") + col("running_total"))
        .drop("block", "_weight", "_offset")
    )


def block_start(position: Column, size: int) -> Column:
    """Return the start of the block containing `position`, for blocks of `size` positions."""
    return position - pmod(position, lit(size))


def merge_block_boundaries(df: DataFrame, is_boundary: Column) -> DataFrame:
    """Move boundary rows into one shared block by setting their `block` to null.

    A second window over `block` can then combine results from adjacent blocks, while most rows stay
    distributed across their original blocks.
    """
    return df.withColumn("block", when(~is_boundary, col("block")))


def with_previous_value(
    df: DataFrame, group_col: str, order_by: Sequence[str], value: Column
) -> DataFrame:
    """Add `previous`, the `value` of the preceding row in the group, or null for the first row.

    `order_by` must be unique within a group, and `value` must not be null.
    """
    block_window = Window.partitionBy(group_col, "block").orderBy(*order_by)
    lag_value = lag(value).over(block_window)
    blocks = _with_range_blocks(df, group_col, *order_by).withColumns(
        {"previous": lag_value, "_last": lead(lit(0)).over(block_window).isNull()}
    )
    merged = merge_block_boundaries(blocks, col("previous").isNull() | col("_last"))
    return merged.withColumn("previous", coalesce("previous", lag_value)).drop(
        "block", "_last"
    )
