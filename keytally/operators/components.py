"""Distributed connected components that scale even when one component contains most of the nodes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count

from keytally.execution import register_module_by_value
from keytally.operators.joins import salted_join
from keytally.sources.scratch import materialize

register_module_by_value(__name__)

# Target number of edges per partition.
LINKS_PER_TASK = 500_000


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum node ID in each node's component, given 0-based `src`-`dst` edges."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return roots


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with pointers from each node to its local component's minimum node."""
    if edge_batches := list(batches):
        endpoints = pa.concat_batches(edge_batches).columns
        nodes = pa.concat_arrays(endpoints).unique().sort()
        roots = find_component_roots(
            len(nodes), *(pc.index_in(column, nodes).to_numpy() for column in endpoints)
        )
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            {"node": nodes.take(non_roots), "component": nodes.take(roots[non_roots])}
        )


def _has_converged(pointers: DataFrame) -> bool:
    """Return whether every node has at most one parent pointer and every pointer targets a root."""
    endpoints = pointers.selectExpr(
        "stack(2, node, true, component, false) AS (node, points)"
    )
    is_unresolved = bool_or("points") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unresolved.alias("loose"))
        .filter("loose")
        .count()
        == 0
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, component)` for each non-root node, where `component` is the minimum node ID.

    `edges` must be materialized and have two non-null node columns. Direction, duplicate edges and
    self-loops are ignored. Edges are first contracted within each partition. Each iteration then
    applies pointer jumping, repartitions by node and contracts again. A node has at most one pointer
    per partition, so high-degree nodes do not cause skew.
    """
    edges = edges.toDF("node", "component")
    n_partitions = edges.count() // LINKS_PER_TASK + 1
    partitioned_edges = edges.repartition(n_partitions)
    while True:
        pointers = materialize(
            partitioned_edges.mapInArrow(_contract_edges, edges.schema), "components"
        )
        if _has_converged(pointers):
            return pointers
        min_parents = (
            pointers.groupBy("node").agg(F.min("component")).toDF("component", "onward")
        )
        partitioned_edges = (
            salted_join(pointers, min_parents, ["component"], spread="node", how="left")
            .select("node", coalesce("onward", "component").alias("component"))
            .repartition(n_partitions, "node")
        )
