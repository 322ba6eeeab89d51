"""Column expressions for consuming keyword matches.

Keywords are processed in list order. Each keyword's leftmost match in a token is counted as a hit
and removed, repeatedly, until no match remains. Two properties make this cheap to compute:

* Keywords contain no whitespace, so a removal never merges two tokens. The rule can be applied to a
  whole text without tokenizing, and the hit count is the bytes removed divided by the keyword's size.
* Removing all matches in a single pass is equivalent to removing them iteratively, unless a removal
  joins the surrounding characters into a new match. This is rare and detectable, so only the
  affected texts fall back to the slower iterative path.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_repeat,
    concat,
    exists,
    format_string,
    greatest,
    length,
    lit,
    octet_length,
    overlay,
    position,
    regexp_extract_all,
    replace,
    struct,
    transform,
    when,
)

from keytally.functions.scalars import bind_once

# Chunk size, in characters, used when scanning a token.
SCAN_STRIDE = 256


def _escape_regex_chars(chars: str) -> str:
    return "".join(f"\\x{{{ord(char):x}}}" for char in chars)


def remove_occurrences(text: Column, keyword: str) -> Column:
    """Remove non-overlapping occurrences of the keyword, left to right."""
    # `contains` scans several times faster than `replace`, and most texts lack the keyword.
    return when(text.contains(keyword), replace(text, lit(keyword))).otherwise(text)


def count_deletions(before: Column, after: Column, keyword: Column | str) -> Column:
    """Count the keyword occurrences removed between `before` and `after`."""
    removed_bytes = octet_length(before) - octet_length(after)
    return (removed_bytes / octet_length(lit(keyword))).cast("long")


def needs_iterative_removal(before: Column, after: Column, keyword: str) -> Column:
    """Check whether single-pass removal from `before` to `after` may differ from iterative removal.

    A match created by a removal is still present in `after`, with one exception: if a suffix of the
    keyword is also its prefix, the new match can overlap the next original match, which the single
    pass removes instead. This leaves a keyword prefix behind and requires two nearby matches.
    """
    may_differ = after.contains(keyword)
    prefixes = [
        keyword[:i] for i in range(1, len(keyword)) if keyword.startswith(keyword[i:])
    ]
    if prefixes:
        pair_pattern = f"{_escape_regex_chars(keyword)}[^ ]{{0,{len(keyword) - 2}}}{_escape_regex_chars(keyword)}"
        may_differ = after.contains(prefixes[0]) & (
            may_differ | before.rlike(pair_pattern)
        )
    return (octet_length(after) < octet_length(before)) & may_differ


def _consume_matches_naive(token: Column, keyword: Column) -> Column:
    """Like `consume_matches`, but rescan after every removal. Quadratic in the token length."""

    def find_next_match(remaining: Column) -> Column:
        return struct(remaining.alias("rest"), position(keyword, remaining).alias("at"))

    def remove_next_match(state: Column, _: Column) -> Column:
        remaining = overlay(state["rest"], lit(""), state["at"], length(keyword))
        return when(state["at"] == 0, state).otherwise(find_next_match(remaining))

    steps = array_repeat(
        lit(0), (octet_length(token) / octet_length(keyword)).cast("int")
    )
    result = aggregate(steps, find_next_match(token), remove_next_match)["rest"]
    return when(token.contains(keyword), result).otherwise(token)


def consume_matches(token: Column, keyword: Column) -> Column:
    """Repeatedly remove the keyword's leftmost match from a token and return the remainder.

    Scans once from left to right, keeping the remainder as a stack of segments. Every new match ends
    in the current chunk, so removals extend backwards by less than one full segment.
    """

    def split_chunks(text: Column, size: Column) -> Column:
        return regexp_extract_all(text, format_string("(?s).{1,%s}", size), 0)

    def push_chunk(stack: Column, chunk: Column) -> Column:
        n_stable = greatest(F.size(stack) - 2, lit(0))
        buffer = concat(array_join(F.slice(stack, n_stable + 1, 2), ""), chunk)
        remaining = bind_once(
            buffer, lambda text: _consume_matches_naive(text, keyword)
        )
        return concat(
            F.slice(stack, 1, n_stable),
            split_chunks(remaining, SCAN_STRIDE * length(keyword)),
        )

    segments = aggregate(
        split_chunks(token, lit(SCAN_STRIDE)), array().cast("array<string>"), push_chunk
    )
    return when(token.contains(keyword), array_join(segments, "")).otherwise(token)


def count_hits_exact(text: Column, keywords: Sequence[str]) -> Column:
    """Count each keyword's hits in lowercased text, in list order. Exact, but bypasses codegen."""
    keyword_array = lit(list(keywords))

    def apply_keyword(state: Column, keyword: Column) -> Column:
        def update_state(remaining: Column) -> Column:
            n_hits = count_deletions(
                array_join(state["rest"], ""), array_join(remaining, ""), keyword
            )
            return struct(
                remaining.alias("rest"),
                array_append(state["hits"], n_hits).alias("hits"),
            )

        return bind_once(
            transform(state["rest"], lambda token: consume_matches(token, keyword)),
            update_state,
        )

    # Characters that appear in no keyword are never removed, so long tokens can be split on them.
    alphabet = "".join(sorted(set("".join(keywords))))
    fragments = regexp_extract_all(text, lit(f"[{_escape_regex_chars(alphabet)}]+"), 0)
    candidates = F.filter(
        fragments, lambda x: exists(keyword_array, lambda keyword: x.contains(keyword))
    )
    initial_state = struct(
        candidates.alias("rest"), array().cast("array<bigint>").alias("hits")
    )
    return aggregate(keyword_array, initial_state, apply_keyword)["hits"]
