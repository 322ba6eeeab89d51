"""Streaming ingestion of uploads into a table of page versions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from keytally.operators.uploads import explode_upload_lines
from keytally.streaming.base import StreamJob
from keytally.streaming.deliveries import deduplicate_uploads

VERSIONS_SCHEMA = "upload_id bigint, line_no bigint, doc string, text string"


class UploadIngest(StreamJob):
    """Appends the lines of each upload to the `versions` table exactly once.

    Duplicates can arrive at any time, so no watermark is set. The state store retains only the id of
    each non-empty upload.
    """

    def result(self) -> DataFrame:
        return self.spark.read.schema(VERSIONS_SCHEMA).parquet(
            f"{self.output}/versions"
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        non_empty_df = stream.filter(col("body") != "").select(
            "upload_id", "doc", "body"
        )
        lines_df = explode_upload_lines(deduplicate_uploads(non_empty_df))
        writer = lines_df.select("upload_id", "line_no", "doc", "text").writeStream
        return writer.format("parquet").option("path", f"{self.output}/versions")
