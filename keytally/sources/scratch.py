"""Scratch space on shared storage for intermediate results that must survive executor loss."""

import tempfile
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from keytally.sources import storage
from keytally.sources.tables import write_table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(SHARED_FOLDER_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="keytally-"))
    return sc.getCheckpointDir()


@cache
def _get_scratch_dir(spark: SparkSession, parent: str) -> str:
    return storage.make_temporary_folder(spark, parent)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory. Its contents are deleted when Spark exits."""
    return f"{_get_scratch_dir(spark, get_checkpoint_dir(spark))}/{label}-{uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, truncating its lineage."""
    return write_table(df, new_scratch_path(df.sparkSession, label))
