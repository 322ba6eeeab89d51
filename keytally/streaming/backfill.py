"""Backfill a streaming job by replaying the rows of a stored table unchanged."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string, lit, percentile_approx, unix_micros

from keytally.sources import storage
from keytally.sources.scratch import new_scratch_path
from keytally.streaming.base import StreamJob, read_parquet_stream

# Approximate maximum input size per micro-batch.
BATCH_BYTES = 64 << 30

# Each state partition writes files in every micro-batch, so small tables use few partitions.
PARTITION_BYTES = 2 << 20


def _write_time_slices(df: DataFrame, timestamp_col: str, max_slices: int) -> list[str]:
    """Write up to `max_slices` similarly sized time slices in one pass; return their paths, oldest first."""
    spark = df.sparkSession
    epoch_micros = unix_micros(timestamp_col)
    (quantiles,) = df.agg(
        percentile_approx(epoch_micros, [i / max_slices for i in range(max_slices)])
    ).first()
    boundaries = lit(sorted(set(quantiles or []))[1:]).cast("array<bigint>")
    slice_id = format_string(
        "%09d", F.size(F.filter(boundaries, lambda boundary: boundary <= epoch_micros))
    )
    output_dir = new_scratch_path(spark, "periods")
    df.withColumn("_period", slice_id).write.partitionBy("_period").parquet(output_dir)
    entries = storage.list_folder(spark, output_dir)
    return [f"{output_dir}/{name}" for name, is_dir in entries.items() if is_dir]


def backfill(
    job: StreamJob,
    path: str,
    schema: str,
    min_batches: int = 3,
    in_order_of: str | None = None,
) -> DataFrame:
    """Stream a Parquet table through a new job and return its result.

    Runs one micro-batch per `BATCH_BYTES`, or about `min_batches` for a smaller table. The number of
    state partitions scales with the table size, up to the session's number of shuffle partitions.

    A table with enough files is streamed in place; otherwise it is first split into more files in
    scratch space. If `in_order_of` names a timestamp column, the table is delivered one time slice at
    a time, because the order in which a stream picks up files cannot be controlled on every file
    system. Rows with a null timestamp come first.
    """
    spark = job.spark
    reader = spark.read.schema(schema)
    source_df = reader.parquet(path)
    staging_dir = new_scratch_path(spark, "inbox")
    size = storage.get_input_size(source_df)
    n_batches = max(math.ceil(size.bytes / BATCH_BYTES), min_batches)
    max_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = min(size.bytes // PARTITION_BYTES + 2, max_partitions)
    if in_order_of is not None:
        for i, slice_dir in enumerate(
            _write_time_slices(source_df, in_order_of, n_batches)
        ):
            storage.move(spark, slice_dir, f"{staging_dir}/{i}")
            job.catch_up(
                read_parquet_stream(
                    spark, f"{staging_dir}/*", schema, files_per_batch=None
                ),
                n_partitions,
            )
        return job.result()

    min_files = 2 * n_batches
    if size.files < min_files:
        source_df.write.option(
            "maxRecordsPerFile", math.ceil(source_df.count() / min_files)
        ).parquet(staging_dir)
        path = staging_dir
    files_per_batch = max(
        math.ceil(storage.get_input_size(reader.parquet(path)).files / n_batches), 1
    )
    return job.catch_up(
        read_parquet_stream(spark, path, schema, files_per_batch), n_partitions
    )
