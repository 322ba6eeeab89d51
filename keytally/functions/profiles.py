"""Column expressions for ranking the keywords in a profile.

A profile is one document's keyword counts, as `array<struct<keyword string, n bigint>>` sorted by
keyword. Ties are broken by position in the profile, i.e. alphabetically.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_position,
    coalesce,
    concat_ws,
    get,
    lit,
    sort_array,
    struct,
    transform,
)

from keytally.functions.scalars import bind_once

PROFILE_TYPE = "array<struct<keyword: string, n: bigint>>"

SortOrder = Literal["asc", "desc"]
TiePolicy = Literal["keep", "collapse"]

# Sentinel values for the top keyword: the document has no hits, or does not exist.
NO_WINNER = "none"
ABSENT_LABEL = "absent"


def hits_to_entries(hits: Column, keywords: Sequence[str]) -> Column:
    """Convert a `hits` array in list order to `(keyword, n)` entries, including zero counts."""
    sorted_keywords = sorted((keyword, i) for i, keyword in enumerate(keywords))
    return array(
        *(
            struct(lit(keyword).alias("keyword"), hits[i].alias("n"))
            for keyword, i in sorted_keywords
        )
    )


def hits_to_profile(hits: Column, keywords: Sequence[str]) -> Column:
    """Convert a `hits` array to a profile, dropping zero counts."""
    return F.filter(hits_to_entries(hits, keywords), lambda entry: entry["n"] > 0)


def total_hits(profile: Column) -> Column:
    """Sum the counts in a profile."""
    return aggregate(profile["n"], lit(0).cast("long"), lambda acc, n: acc + n)


def validate_ranking(order: SortOrder, ties: TiePolicy) -> None:
    """Raise `ValueError` for an unknown sort order or tie policy."""
    if order not in ("asc", "desc"):
        raise ValueError(f"order must be 'asc' or 'desc', not {order!r}")
    if ties not in ("keep", "collapse"):
        raise ValueError(f"ties must be 'keep' or 'collapse', not {ties!r}")


def ranking(
    profile: Column, order: SortOrder = "desc", ties: TiePolicy = "keep"
) -> Column:
    """Sort a profile's entries by count. `ties="collapse"` keeps only the last entry per count."""
    validate_ranking(order, ties)

    def with_sort_key(entry: Column, index: Column) -> Column:
        n = entry["n"]
        sort_key = n if order == "asc" else -n
        return struct(
            sort_key.alias("rank"),
            index.alias("at"),
            entry["keyword"].alias("keyword"),
            n.alias("n"),
        )

    def collapse_ties(ranked: Column) -> Column:
        return F.filter(
            ranked, lambda entry, i: ~entry["n"].eqNullSafe(get(ranked, i + 1)["n"])
        )

    ranked = sort_array(transform(profile, with_sort_key))
    return ranked if ties == "keep" else bind_once(ranked, collapse_ties)


def signature(
    profile: Column, order: SortOrder = "desc", ties: TiePolicy = "keep"
) -> Column:
    """Return the keywords in rank order as a comma-separated string."""
    return array_join(ranking(profile, order, ties)["keyword"], ",")


def get_top_entry(profile: Column) -> Column:
    """Return the entry with the most hits (the first on ties), or null for an empty profile."""
    counts = profile["n"]
    return get(profile, (array_position(counts, array_max(counts)) - 1).cast("int"))


def get_top_keyword(profile: Column) -> Column:
    """Return the keyword with the most hits, or `NO_WINNER` for an empty profile."""
    return coalesce(get_top_entry(profile)["keyword"], lit(NO_WINNER))


def format_entry(keyword: Column | str, n: Column | str) -> Column:
    """Format an entry as `keyword-n`."""
    return concat_ws("-", keyword, n)


def format_profile(profile: Column) -> Column:
    """Format a profile as `keyword-n,keyword-n`."""
    formatted_entries = transform(
        profile, lambda entry: format_entry(entry["keyword"], entry["n"])
    )
    return array_join(formatted_entries, ",")
