"""Column expressions for parsing document names and URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    lit,
    md5,
    octet_length,
    regexp_extract,
    replace,
    size,
    split,
    substring_index,
    transform,
    unhex,
    url_decode,
    when,
)

from keytally.functions.scalars import bind_once
from keytally.functions.text import drop_last_bytes, fold_case

# Field and line delimiters in a `key<TAB>value` file.
FIELD_DELIMITERS = "\t\n\r"


def substring_after_last(text: Column | str, delimiter: str) -> Column:
    """Return the substring after the last delimiter, or the whole text if there is none."""
    return substring_index(text, delimiter, -1)


def substring_before_last(text: Column | str, delimiter: str) -> Column:
    """Return the substring before the last delimiter, or an empty string if there is none."""
    return drop_last_bytes(
        text,
        octet_length(substring_after_last(text, delimiter)) + len(delimiter.encode()),
    )


def is_hidden_file(path: Column | str) -> Column:
    """Check whether the file name starts with `_` or `.`, as marker and checksum files do."""
    file_name = substring_after_last(path, "/")
    return file_name.startswith("_") | file_name.startswith(".")


def is_tsv_safe(name: Column) -> Column:
    """Check whether a name can be written to a `key<TAB>value` file without escaping."""
    return ~name.rlike(f"[{FIELD_DELIMITERS}]")


def get_parent_folder(path: Column | str) -> Column:
    """Return the path up to and including its last slash, or an empty string if there is none."""
    return drop_last_bytes(path, octet_length(substring_after_last(path, "/")))


def get_ancestor_folders(path: Column | str) -> Column:
    """Return every prefix ending in a single slash: `x://h/a/b` gives `x://h/` and `x://h/a/`."""

    def build_prefixes(segments: Column) -> Column:
        return transform(
            F.slice(segments, 1, size(segments) - 1),
            lambda _, i: concat(array_join(F.slice(segments, 1, i + 1), "/"), lit("/")),
        )

    return bind_once(split(path, "(?<!/)/(?!/)"), build_prefixes)


def extract_host(url: Column | str) -> Column:
    """Return the lowercased text between the first `://` and the next `/`, `?` or `#`; empty if absent."""
    return coalesce(regexp_extract(fold_case(url), "://([^/?#]*)", 1), lit(""))


def digest(col_name: str) -> Column:
    """Hash a column to a 16-byte MD5 key, to shrink shuffles that repeat the name for every word."""
    return unhex(md5(col(col_name).cast("string")))


def percent_decode(text: Column) -> Column:
    """Decode the `%XX` escapes in a URI. Unlike form decoding, this preserves `+`."""
    decoded = url_decode(replace(text, lit("+"), lit("%2B")))
    return when(text.contains("%"), decoded).otherwise(text)
