"""Keyword subset selection using greedy maximum coverage."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    collect_list,
    desc,
    explode,
    sort_array,
)

from keytally.sources.scratch import materialize

_COVER_SCHEMA = pa.schema(
    {
        "pick_no": pa.int64(),
        "keyword": pa.string(),
        "n_new": pa.int64(),
        "n_covered": pa.int64(),
    }
)


def compute_greedy_cover(counts_df: DataFrame, limit: int = 10) -> DataFrame:
    """Select up to `limit` keywords, each time taking the one matching the most uncovered documents.

    Each row has `pick_no`, the newly covered count `n_new` and the running total `n_covered`.
    Documents are first grouped by keyword set, so each selection is one aggregation over those sets.
    """
    keywords = sort_array(collect_list("keyword")).alias("keywords")
    uncovered_df = materialize(
        counts_df.groupBy("doc").agg(keywords).groupBy("keywords").count(), "sets"
    )
    selected, n_covered = [], 0
    for pick_no in range(1, limit + 1):
        best_row = (
            uncovered_df.select(explode("keywords").alias("keyword"), "count")
            .groupBy("keyword")
            .agg(F.sum("count").alias("n_new"))
            .orderBy(desc("n_new"), "keyword")
            .first()
        )
        if best_row is None:
            break
        n_covered += best_row.n_new
        selected.append(
            {"pick_no": pick_no, **best_row.asDict(), "n_covered": n_covered}
        )
        uncovered_df = uncovered_df.filter(
            ~array_contains("keywords", best_row.keyword)
        )
    return counts_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(selected, _COVER_SCHEMA)
    )
