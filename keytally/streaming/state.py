"""Stateful aggregation that also emits each key's previous value, unlike Spark's built-in aggregates."""

from collections import defaultdict
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from keytally.execution import register_module_by_value

register_module_by_value(__name__)


def added_up(values: list[list]) -> list:
    """Return the element-wise sum of the lists."""
    return [sum(items) for items in zip(*values)]


def united(values: list[list]) -> list:
    """Return the sorted set union of the lists."""
    return sorted(set().union(*values))


def track_value_changes(
    df: DataFrame, merge_fn: Callable[[list[list]], list]
) -> DataFrame:
    """Aggregate a `(doc, value)` stream, emitting the `old` and `new` value of each changed document.

    Values are arrays. `merge_fn` combines several into one and must be associative and commutative.
    `old` is null the first time a document is seen. A micro-batch accesses state only for the documents
    it contains. Rows are pre-aggregated before the shuffle, so a high-volume document does not cause skew.
    """
    df = df.select("doc", "value")
    value_type = df.schema["value"].dataType.simpleString()

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values_by_doc = defaultdict(list)
            for doc, value in zip(*batch.to_pydict().values()):
                values_by_doc[doc].append(value)
            yield pa.record_batch(
                [list(values_by_doc), list(map(merge_fn, values_by_doc.values()))],
                schema=batch.schema,
            )

    def update_state(
        _, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        old = new = list(state.get[0]) if state.exists else None
        for pdf in pdf_iter:
            values = [value.tolist() for value in pdf["value"]]
            new = merge_fn(values if new is None else [new, *values])
        if new != old:
            state.update((new,))
            yield pd.DataFrame({"old": [old], "new": [new]})

    return (
        df.mapInArrow(pre_aggregate, f"doc string, value {value_type}")
        .groupBy("doc")
        .applyInPandasWithState(
            update_state,
            f"old {value_type}, new {value_type}",
            f"value {value_type}",
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
