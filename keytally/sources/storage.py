"""Hadoop FileSystem helpers for operations that the DataFrame API does not provide."""

import re
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

SUCCESS = "_SUCCESS"

# Write options that suppress `_SUCCESS` for a partial write; the caller creates the marker later.
UNMARKED = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


class InputSize(NamedTuple):
    """The file count and total size in bytes of an input."""

    files: int
    bytes: int


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def get_input_size(source: DataFrame) -> InputSize:
    """Return the file count and size of a freshly read DataFrame, using Spark's cached file listing."""
    relation = source._jdf.queryExecution().analyzed().collectLeaves().head()
    return InputSize(
        len(source._jdf.inputFiles()), int(str(relation.stats().sizeInBytes()))
    )


def _jvm_array_to_string(spark: SparkSession, array) -> str:
    """Format a JVM array as "{a,b}" in a single Py4J call, rather than three calls per element."""
    return getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(array)


def list_folder(spark: SparkSession, folder: str) -> dict[str, bool]:
    """Map the name of each direct child of a directory to whether it is a directory, sorted by name."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.isDirectory(hadoop_path) or not (statuses := fs.listStatus(hadoop_path)):
        return {}
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    parent = paths[0].getParent().toString().rstrip("/")
    names = f",{_jvm_array_to_string(spark, paths)[1:-1]}".split(f",{parent}/")[1:]
    is_dir_flags = [
        flag == "true"
        for flag in re.findall(
            r"; isDirectory=(\w+)", _jvm_array_to_string(spark, statuses)
        )
    ]
    if len(is_dir_flags) != len(names):
        is_dir_flags = [status.isDirectory() for status in statuses]
    return dict(sorted(zip(names, is_dir_flags)))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it is missing."""
    return list(list_folder(spark, folder))


def assert_path_absent(spark: SparkSession, path: str) -> None:
    """Raise `FileExistsError` if the path exists, so new output is never mixed with existing data."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists")


def write_note(spark: SparkSession, path: str, text: str = "") -> None:
    """Atomically create a new, small text file."""
    fs, hadoop_path = _resolve_path(spark, path)
    staging_path = hadoop_path.suffix(f".{uuid4().hex}") if text else hadoop_path
    stream = fs.create(staging_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if text and not fs.rename(staging_path, hadoop_path):
        raise OSError(f"could not create {path}")


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Move a file or directory within one file system. Fails if the destination exists."""
    assert_path_absent(spark, destination)
    fs, dest_path = _resolve_path(spark, destination)
    if not (
        fs.mkdirs(dest_path.getParent())
        and fs.rename(_resolve_path(spark, source)[1], dest_path)
    ):
        raise OSError(f"could not move {source} to {destination}")


def read_small_file(spark: SparkSession, path: str) -> str:
    """Return the contents of a small file as a string."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_or_verify_settings(spark: SparkSession, path: str, text: str) -> None:
    """Save an output's settings, or raise `ValueError` if they differ from those already saved."""
    if not exists(spark, path):
        write_note(spark, path, text)
    elif (saved_settings := read_small_file(spark, path)) != text:
        raise ValueError(
            f"{path} records {saved_settings}, which cannot be changed to {text}"
        )


def mark_success(spark: SparkSession, folder: str) -> None:
    """Write the `_SUCCESS` marker to signal that an output directory is complete."""
    write_note(spark, f"{folder}/{SUCCESS}")


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named subdirectory of `parent` that is deleted when Spark exits."""
    fs, hadoop_path = _resolve_path(spark, f"{parent}/keytally-{uuid4().hex}")
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()
