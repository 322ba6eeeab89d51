"""Substring matching with shuffle joins, for keyword tables that are too large to broadcast.

Both public functions match distinct tokens and join the result back, so a frequent token is searched
only once. Terms are `(list_id, priority, keyword)` rows, unique on list and keyword.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    lit,
    octet_length,
    sequence,
    struct,
)

from keytally.functions.matching import consume_matches, count_deletions
from keytally.operators.joins import salted_join
from keytally.sources.scratch import materialize


def _explode_substrings(df: DataFrame, column: str, keywords: DataFrame) -> DataFrame:
    """Explode `column` into every substring as long as some keyword, as the equi-join key `keyword`."""
    # Slicing by bytes takes constant time, whereas slicing by characters scans the token from its start.
    keyword_lengths = keywords.agg(collect_set(octet_length("keyword"))).scalar()
    substring_length = col("_size")
    text_length = octet_length(column)
    substring = F.substring("_bytes", col("_start"), substring_length).cast("string")
    return (
        df.withColumn("_bytes", col(column).cast("binary"))
        .withColumn("_size", explode(keyword_lengths))
        .filter(substring_length <= text_length)
        .withColumn(
            "_start", explode(sequence(lit(1), text_length - substring_length + 1))
        )
        .select(*df.columns, substring.alias("keyword"))
    )


def join_contained_keywords(tokens: DataFrame, keywords: DataFrame) -> DataFrame:
    """Join each `(doc, token)` row to every keyword that its lowercase token contains."""
    substrings = _explode_substrings(
        tokens.select("token").distinct(), "token", keywords
    )
    matches = substrings.join(keywords, "keyword", "left_semi").distinct()
    return salted_join(tokens, matches, ["token"], spread="doc").select(
        *tokens.columns, "keyword"
    )


def _consume_next_term(candidates: DataFrame) -> DataFrame:
    """Per token and list, count and remove the matches of the first candidate in priority order."""
    next_term = F.min(struct("priority", "keyword")).alias("turn")
    selected = candidates.groupBy("token", "list_id", "rest").agg(next_term)
    consumed = selected.withColumn(
        "left", consume_matches(col("rest"), col("turn.keyword"))
    )
    result = consumed.select(
        "token",
        "list_id",
        col("left").alias("rest"),
        col("turn.priority").alias("reached"),
        "turn.keyword",
        count_deletions(col("rest"), col("left"), col("turn.keyword")).alias("hits"),
    )
    return materialize(result, "turn")


def count_terms(tokens: DataFrame, terms: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count hits `n` in lowercase tokens per `by`, `list_id` and `keyword`, consuming matched text.

    Each pass advances every token to the next keyword that it still contains. The number of passes is
    bounded by the distinct keywords matched in one token, and each pass is smaller than the last.
    """
    token_counts = materialize(tokens.groupBy(*by, "token").count(), "tokens")
    distinct_tokens = token_counts.select(
        "token", col("token").alias("rest")
    ).distinct()
    passes = [
        _consume_next_term(
            _explode_substrings(distinct_tokens, "rest", terms).join(terms, "keyword")
        )
    ]
    while not passes[-1].isEmpty():
        substrings = _explode_substrings(
            passes[-1].drop("keyword", "hits"), "rest", terms
        )
        candidates = substrings.join(terms, ["list_id", "keyword"]).filter(
            "priority > reached"
        )
        passes.append(_consume_next_term(candidates))
    return (
        salted_join(
            token_counts, reduce(DataFrame.union, passes), ["token"], spread=struct(*by)
        )
        .groupBy(*by, "list_id", "keyword")
        .agg(F.sum(col("count") * col("hits")).alias("n"))
    )
