"""Write-once output directories that let a job resume without recomputing or deleting output."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import SparkSession

from keytally.sources import storage

MARKER_PREFIX = "_done."


def get_marker_path(output_dir: str) -> str:
    """Return the path of the commit marker for an output directory."""
    root, _, name = output_dir.rpartition("/")
    return f"{root}/{MARKER_PREFIX}{name}"


class CommitStore:
    """Named outputs under a root directory, each visible only once it is committed.

    Each attempt writes to its own `NAME.TOKEN` directory and commits by creating an empty marker
    file next to it. This needs no atomic rename, so it is also safe on object stores. Each root
    supports a single writer and any number of concurrent readers.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def finished(self) -> dict[str, str]:
        """Map the name of each committed output to its directory, sorted by name."""
        names = storage.list_names(self.spark, self.root)
        dir_names = [
            n.removeprefix(MARKER_PREFIX) for n in names if n.startswith(MARKER_PREFIX)
        ]
        return {
            dir_name.rpartition(".")[0]: f"{self.root}/{dir_name}"
            for dir_name in dir_names
        }

    def write_once(self, name: str, write_fn: Callable[[str], object]) -> str:
        """Return an output's directory, calling `write_fn(output_dir)` unless already committed."""
        if committed_dir := self.finished().get(name):
            return committed_dir
        output_dir = f"{self.root}/{name}.{uuid4().hex[:12]}"
        write_fn(output_dir)
        storage.write_note(self.spark, get_marker_path(output_dir))
        return output_dir
