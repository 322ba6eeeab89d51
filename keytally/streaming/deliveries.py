"""Deduplication of redelivered uploads in a stream."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf


def deduplicate_uploads(uploads: DataFrame) -> DataFrame:
    """Deduplicate uploads by `upload_id`, within and across micro-batches.

    No watermark is set: a file can be picked up any time after it was received, and a watermark would
    silently drop its uploads. The state store therefore retains every id (and only the id) indefinitely.
    """

    @arrow_udf("boolean")
    def is_first_in_batch(ids: pa.Array) -> pa.Array:
        is_first = np.zeros(len(ids), bool)
        is_first[np.unique(ids.to_numpy(), return_index=True)[1]] = True
        return pa.array(is_first)

    # Spark shuffles all duplicates of an id to one task, so deduplicate each Arrow batch first to
    # limit skew from retry storms. Only the id column is transferred out of the JVM.
    prefiltered_df = uploads.filter(is_first_in_batch.asNondeterministic()("upload_id"))
    return prefiltered_df.dropDuplicates(["upload_id"])
