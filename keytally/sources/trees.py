"""Read a directory tree recursively, either at once or in batches with a bounded file count.

Spark skips directories whose names look hidden, and keeps an in-memory index entry for every file
that a DataFrame reads. The tree is therefore listed first, one directory at a time, and passed to
Spark as a list of root paths.
"""

from collections.abc import Generator, Iterator

from pyspark.sql import DataFrame, SparkSession

from keytally.functions.names import is_hidden_file
from keytally.sources import storage

_READ_OPTIONS = {
    "recursiveFileLookup": "true",
    # Treat root paths as literals, not glob patterns.
    "__globPaths__": "false",
    # Hadoop's checksummed local file system fails on file names that contain a colon.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def _is_ignored_folder(dir_name: str) -> bool:
    if dir_name.startswith(("_metadata", "_common_metadata")):
        return False
    is_marker = dir_name.startswith("_") and "=" not in dir_name
    return is_marker or dir_name.startswith(".") or dir_name.endswith("._COPYING_")


def _find_scan_roots(
    spark: SparkSession, directory: str, max_files: float
) -> Generator[tuple[str, int], None, int | None]:
    """Yield `(path, file count)` for each path that must be scanned as a separate root.

    Return the number of remaining files that a scan of `directory` covers, or None if it was split.
    """
    file_counts, is_split = {}, False
    for name, is_dir in storage.list_folder(spark, directory).items():
        path = f"{directory}/{name}"
        if not is_dir:
            file_counts[path] = int(not name.startswith(("_", ".")))
        elif (n_files := (yield from _find_scan_roots(spark, path, max_files))) is None:
            is_split = True
        elif _is_ignored_folder(name):
            yield path, n_files
        else:
            file_counts[path] = n_files
    if not is_split and sum(file_counts.values()) <= max_files:
        return sum(file_counts.values())
    yield from file_counts.items()
    return None


def split_tree_into_batches(
    spark: SparkSession, directory: str, max_files: float = float("inf")
) -> Iterator[list[str]]:
    """Yield one or more batches of root paths, each covering at most `max_files` files.

    Every file belongs to exactly one batch.
    """

    def iter_roots() -> Iterator[tuple[str, int]]:
        if n_files := (yield from _find_scan_roots(spark, directory, max_files)):
            yield directory, n_files

    batch, batch_file_count = [], 0
    for root, n_files in iter_roots():
        if batch_file_count + n_files > max_files:
            yield batch
            batch, batch_file_count = [], 0
        if n_files:
            batch.append(root)
            batch_file_count += n_files
    yield batch or [directory]


def read_roots(
    spark: SparkSession, roots: list[str], fmt: str, schema: str | None = None
) -> DataFrame:
    """Recursively read all files at or under the root paths, excluding hidden files."""
    df = spark.read.load(roots, fmt, schema, **_READ_OPTIONS)
    return df.filter(~is_hidden_file("_metadata.file_name"))
