"""Column expressions for splitting text into lines, tokens and words."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collate,
    concat,
    greatest,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    substring_index,
)

# Space, tab, line feed, carriage return and form feed. Other whitespace does not split tokens.
TOKEN_SEPARATORS = " \t\n\r\f"


def fold_case(text: Column | str) -> Column:
    """Lowercase text using the default Unicode rules.

    Plain `lower` depends on the JVM locale; a Turkish locale, for example, maps `I` to a dotless
    letter. The root collation gives the same result on every machine.
    """
    return lower(collate(text, "UNICODE")).cast("string")


def normalize_separators(text: Column | str) -> Column:
    """Replace every token separator with a space, so the text can be split without a regex."""
    for separator in TOKEN_SEPARATORS.replace(" ", ""):
        text = replace(text, lit(separator), lit(" "))
    return text


def tokens(text: Column | str) -> Column:
    """Split text into non-empty tokens, preserving punctuation and markup."""
    return array_remove(split(normalize_separators(text), " "), "")


def extract_words(text: Column | str) -> Column:
    """Extract maximal runs of Unicode letters."""
    return regexp_extract_all(text, lit(r"\p{L}+"), 0)


def split_lines(text: Column | str) -> Column:
    """Split text on LF, CRLF or CR. A trailing line terminator does not add an empty line."""
    return regexp_extract_all(text, lit(r"(?!\z)([^\r\n]*)(?:\r\n?|\n|\z)"), 1)


def drop_last_bytes(text: Column | str, n_bytes: Column) -> Column:
    """Drop the last `n_bytes` bytes. Byte offsets avoid the scan needed to count characters."""
    prefix_length = greatest(octet_length(text) - n_bytes, lit(0))
    encoded = (col(text) if isinstance(text, str) else text).cast("binary")
    return substring(encoded, lit(1), prefix_length).cast("string")


def strip_tags(text: Column | str, replacement: str = " ") -> Column:
    """Replace each span from `<` to the next `>`. An unclosed `<` is treated as plain text."""
    # Skip the text after the last `>`, where the regex would scan to the end for every unclosed `<`.
    tail = substring_index(text, ">", -1)
    head = drop_last_bytes(text, octet_length(tail))
    return concat(regexp_replace(head, "<[^>]*>", replacement), tail)


def _extract_outside_markup(html: Column | str, pattern: str) -> Column:
    matches = regexp_extract_all(fold_case(html), lit(f"({pattern})|<[^<>]*+>"), 1)
    return array_remove(matches, "")


def extract_visible_words(html: Column | str) -> Column:
    """Extract lowercased words outside HTML tags, preserving internal hyphens and apostrophes."""
    return _extract_outside_markup(html, r"\p{L}[\p{L}\p{M}'-]*(?<!['-])")


def extract_visible_terms(html: Column | str) -> Column:
    """Like `extract_visible_words`, but preserve terms such as `c++`, `node.js`, `r2d2` and `page(s)`."""
    alnum = r"[\p{L}\p{M}\p{N}]"
    bracketed = rf"\({alnum}*+\)|\[{alnum}*+\]"
    return _extract_outside_markup(
        html, rf"{alnum}(?:{alnum}++|[+#*]|['._-](?={alnum}|\*)|{bracketed})*+"
    )


def contains_any(text: Column, keywords: Iterable[str]) -> Column:
    """Check whether any keyword is a substring of the text."""
    return reduce(or_, (text.contains(keyword) for keyword in keywords))


def find_contained_keywords(text: Column, keywords: Iterable[str]) -> Column:
    """Return the keywords that are substrings of the text, in list order. Intended for short lists."""
    return F.filter(lit(list(keywords)), lambda keyword: text.contains(keyword))
