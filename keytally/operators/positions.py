"""Positional analysis of keyword hits within documents. The input is `(doc, line_no, text)` rows.

One document can hold a large share of all lines, so nothing here is partitioned by document alone.
Lines are processed in blocks, and only rows at block boundaries need to be merged across blocks.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bit_count,
    bit_or,
    coalesce,
    col,
    count_if,
    explode,
    get,
    inline,
    lag,
    last,
    least,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    transform,
    trim,
    try_subtract,
    when,
)

from keytally.functions import text as T
from keytally.functions.scalars import bit_mask, bind_once, total
from keytally.keywords import validate_keywords
from keytally.operators.counting import (
    keyword_counts,
    sum_hits,
    unpivot_hits,
    with_hits,
)
from keytally.operators.ordering import block_start, merge_block_boundaries
from keytally.operators.tokens import filter_lines

BLOCK_LINES = 8_192

# Opening-tag prefixes that identify a section heading.
HEADING_TAGS = ("<h2>", "<h2 ", "<H2>", "<H2 ")

MASK_BITS = 64


def keyword_in_context(
    lines: DataFrame, keywords: Sequence[str], width: int = 3
) -> DataFrame:
    """Build a concordance of tokens containing a keyword, with `width` context tokens on each side."""
    keywords = validate_keywords(keywords)

    def build_excerpts(tokens: Column) -> Column:
        def build_excerpt(lowercase_token: Column, index: Column) -> Column:
            n_left = least(index, lit(width))
            excerpt = struct(
                (index.cast("long") + 1).alias("token_no"),
                T.find_contained_keywords(lowercase_token, keywords).alias("keyword"),
                get(tokens, index).alias("token"),
                array_join(F.slice(tokens, index - n_left + 1, n_left), " ").alias(
                    "left_context"
                ),
                array_join(F.slice(tokens, index + 2, width), " ").alias(
                    "right_context"
                ),
            )
            return when(T.contains_any(lowercase_token, keywords), excerpt)

        return array_compact(transform(T.tokens("folded"), build_excerpt))

    # Build the excerpts before exploding the row, so that a long line is not copied for every token.
    return (
        filter_lines(lines, keywords)
        .select("doc", "line_no", inline(bind_once(T.tokens("text"), build_excerpts)))
        .withColumn("keyword", explode("keyword"))
    )


def section_keyword_counts(
    lines: DataFrame, keywords: Sequence[str], block_lines: int = BLOCK_LINES
) -> DataFrame:
    """Count hits `n` per document, section and keyword.

    A section starts at a line with an `<h2>` tag. `section_line` is that line's number and `heading`
    is its text with tags stripped. Lines before the first heading get a null `heading` and a
    `section_line` of 0, or the heading's line number minus one if that heading is on line 0 or less.
    """
    keywords = validate_keywords(keywords)
    heading = when(
        T.contains_any(col("text"), HEADING_TAGS), trim(T.strip_tags("text", ""))
    )
    is_heading = col("heading").isNotNull()
    line_hits = (
        with_hits(
            lines.withColumn("heading", heading), keywords, keep_misses=is_heading
        )
        .groupBy("doc", "line_no", "heading")
        .agg(sum_hits(keywords))
        .withColumn("block", block_start(col("line_no"), block_lines))
    )

    block_window = Window.partitionBy("doc", "block")
    section_start = when(is_heading, struct("line_no", "heading"))
    current_section = last("section", ignorenulls=True).over(
        block_window.orderBy("line_no")
    )
    partial_sections = (
        line_hits.withColumn("section", section_start)
        .withColumn("first_heading", F.min("section.line_no").over(block_window))
        .withColumns(
            {
                "section": current_section,
                "last_section": F.max("section").over(block_window),
            }
        )
        .groupBy("doc", "block", "section", "last_section", "first_heading")
        .agg(sum_hits(keywords), F.min("line_no").alias("line_no"))
    )

    # Lines before a block's first heading belong to the last section of an earlier block.
    section = col("section")
    sections = (
        merge_block_boundaries(
            partial_sections, section.isNull() | (section == col("last_section"))
        )
        .withColumns(
            {
                "section": current_section,
                "first_heading": F.min("first_heading").over(block_window),
            }
        )
        .groupBy("doc", "block", "section", "first_heading")
        .agg(sum_hits(keywords))
    )
    preamble_line = least(try_subtract("first_heading", lit(1)), lit(0))
    section_line = coalesce("section.line_no", preamble_line).alias("section_line")
    return unpivot_hits(sections, keywords).select(
        "doc", section_line, "keyword", "section.heading", "n"
    )


def _merge_spans(spans: DataFrame, max_gap: int) -> DataFrame:
    span_window = Window.partitionBy("doc", "keyword", "block").orderBy("first_line")
    is_new_passage = col("first_line") - lag("last_line").over(span_window) > max_gap
    return (
        spans.withColumn("passage", count_if(is_new_passage).over(span_window))
        .groupBy("doc", "keyword", "block", "passage")
        .agg(
            F.min("first_line").alias("first_line"),
            F.max("last_line").alias("last_line"),
            F.sum("n_lines").alias("n_lines"),
            F.sum("n_hits").alias("n_hits"),
        )
        .drop("passage")
    )


def keyword_passages(
    lines: DataFrame,
    keywords: Sequence[str],
    max_gap: int = 3,
    block_lines: int = BLOCK_LINES,
) -> DataFrame:
    """Group each keyword's matching lines into maximal runs of lines at most `max_gap` apart."""
    spans = keyword_counts(lines, keywords, ["doc", "line_no"]).select(
        "doc",
        "keyword",
        block_start(col("line_no"), block_lines).alias("block"),
        col("line_no").alias("first_line"),
        col("line_no").alias("last_line"),
        lit(1).alias("n_lines"),
        col("n").alias("n_hits"),
    )
    near_block_start = col("first_line") - col("block") < max_gap
    near_block_end = col("last_line") - col("block") >= block_lines - max_gap
    partial_passages = merge_block_boundaries(
        _merge_spans(spans, max_gap), near_block_start | near_block_end
    )
    return _merge_spans(partial_passages, max_gap).drop("block")


def keyword_proximity(
    lines: DataFrame, keywords: Sequence[str], distance: int = 3
) -> DataFrame:
    """For each ordered keyword pair, count the lines matching the first that have the second nearby.

    `n_lines` counts the lines that match `keyword`, `n_near` those with a hit of `other_keyword` at
    most `distance` lines away, and `n_same_line` those that match both.

    Each block of lines is encoded as one bitmask per keyword, with `distance` bits of overlap on each
    side for the lines of adjacent blocks. This needs one small shuffle and no sort or self-join.
    """
    keywords = validate_keywords(keywords)
    if len(keywords) < 2:
        raise ValueError("proximity needs at least two keywords")
    if not 0 <= distance < MASK_BITS // 2:
        raise ValueError(f"distance must lie between 0 and {MASK_BITS // 2 - 1}")
    block_lines = MASK_BITS - 2 * distance
    keyword_indices = range(len(keywords))

    line_no = col("line_no")
    block_range = (
        block_start(line_no + offset, block_lines) for offset in (-distance, distance)
    )
    line_bit = bit_mask(line_no - col("block") + distance)
    mask_exprs = (
        bit_or(when(col("hits")[i] > 0, line_bit).otherwise(0)) for i in keyword_indices
    )
    blocks = (
        with_hits(lines, keywords)
        .withColumn("block", explode(sequence(*block_range, lit(block_lines))))
        .groupBy("doc", "block")
        .agg(array(*mask_exprs).alias("masks"))
    )

    def dilate_mask(mask: Column) -> Column:
        offsets = range(1, distance + 1)
        shifted = (
            shift(mask, offset)
            for offset in offsets
            for shift in (shiftleft, shiftrightunsigned)
        )
        return reduce(lambda left, right: left.bitwiseOR(right), shifted, mask)

    interior_bits = shiftleft(
        shiftrightunsigned(lit(-1).cast("long"), 2 * distance), distance
    )
    masks = [col("masks")[i] for i in keyword_indices]
    interior_masks = [mask.bitwiseAND(interior_bits) for mask in masks]
    dilated_masks = [dilate_mask(mask) for mask in masks]

    def build_pair_stats(a: int, b: int) -> Column:
        return struct(
            lit(keywords[a]).alias("keyword"),
            lit(keywords[b]).alias("other_keyword"),
            total(bit_count(interior_masks[a])).alias("n_lines"),
            total(bit_count(interior_masks[a].bitwiseAND(dilated_masks[b]))).alias(
                "n_near"
            ),
            total(bit_count(interior_masks[a].bitwiseAND(masks[b]))).alias(
                "n_same_line"
            ),
        )

    pairs = array(
        *(build_pair_stats(a, b) for a, b in permutations(keyword_indices, 2))
    )
    return blocks.agg(pairs.alias("pairs")).select(inline("pairs"))
