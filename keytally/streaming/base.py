"""Shared base for streaming jobs: a file source, an output directory and an exactly-once sink."""

import json
import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from keytally.sources import storage
from keytally.sources.versioned import VersionedTable

_QUERY_START_LOCK = threading.Lock()


def read_parquet_stream(
    spark: SparkSession, input_dir: str, schema: str, files_per_batch: int | None = 1000
) -> DataFrame:
    """Stream the Parquet files that arrive in a directory, oldest file first."""
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


@contextmanager
def _override_query_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily override session settings for a single query, which copies them when it starts."""
    with _QUERY_START_LOCK:
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under one output directory.

    Restarting a job on the same directory resumes it from the checkpoint.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has published so far."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the job's streaming query, including its sink."""

    def _settings(self) -> dict:
        """Return the settings that the stored state depends on, which must not change on restart."""
        return {}

    def start(
        self, stream_df: DataFrame, partitions: int | None = None, **trigger
    ) -> StreamingQuery:
        """Start the query in the background. `trigger` is passed to Spark, e.g. `processingTime=...`.

        `partitions` sets the number of state partitions on the first start and cannot be changed
        later. It defaults to the session's number of shuffle partitions.
        """
        settings = json.dumps({"job": type(self).__name__, **self._settings()})
        storage.write_or_verify_settings(
            self.spark, f"{self.output}/_settings.json", settings
        )
        writer = self._writer(stream_df).option(
            "checkpointLocation", f"{self.output}/checkpoint"
        )
        # No job emits output when only the watermark advances, so skip no-data micro-batches.
        overrides = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
        if partitions:
            overrides["spark.sql.shuffle.partitions"] = str(partitions)
        with _override_query_settings(stream_df.sparkSession, overrides):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(
        self, stream_df: DataFrame, partitions: int | None = None
    ) -> DataFrame:
        """Process all available data in micro-batches, then stop and return the result."""
        self.start(stream_df, partitions, availableNow=True).awaitTermination()
        return self.result()

    def _table(self, name: str, schema: str, *key_cols: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.output}/{name}", schema, key_cols)

    def _land(
        self, df: DataFrame, table: VersionedTable, output_mode: str
    ) -> DataStreamWriter:
        """Build a sink that writes micro-batch N as version N of the table, then calls `_publish(N)`.

        Batches are upserted into a keyed table and overwrite an unkeyed one. Each version is written at
        most once, so a batch that Spark replays after a restart only writes what is missing.
        """
        write_version = table.change if table.key else table.replace

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if table.latest_version() >= batch_id:
                # Spark must still evaluate the whole replayed batch to update its state store.
                batch_df.write.format("noop").mode("append").save()
            write_version(batch_df, batch_id)
            self._publish(batch_id)

        return df.writeStream.outputMode(output_mode).foreachBatch(write_batch)

    def _publish(self, batch_id: int) -> None:
        """Derive version `batch_id` of the job's downstream tables from the committed batch."""
