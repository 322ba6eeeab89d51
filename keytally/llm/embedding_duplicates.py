"""Cluster near-duplicate embeddings using an exact, tiled cosine similarity join.

Distinct vectors are sorted by their leading principal components and split into tiles. Two tiles
are compared only if their bounding boxes are close enough to contain a match. Dot products are
accumulated starting from the leading dimensions. The contribution of the remaining dimensions is
bounded by the product of the suffix norms, so most vectors are pruned after the first few. Each
tile comparison returns a match count and a component root per vector, never the matching pairs.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    call_function,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    floor,
    forall,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from keytally.execution import register_module_by_value
from keytally.operators.components import connected_components, find_component_roots
from keytally.operators.joins import broadcast_if_small, lookup, salted_join
from keytally.operators.matrices import (
    matrix_to_lists,
    lists_to_matrix,
    sum_partial_rows,
    normalize_rows,
)
from keytally.sources.scratch import materialize

register_module_by_value(__name__)

# Number of principal components used to sort tiles and compute their bounding boxes.
BOUNDING_BOX_DIMENSIONS = 8

# Number of dimensions in the first partial dot product; each later step doubles it.
PREFILTER_DIMENSIONS = 16

# Tolerance on pruning bounds, so that rounding errors in the projection cannot drop a match.
_EPSILON = 1e-9
_ROWS_PER_BATCH = 256

# Only vectors with equal values in these columns are compared.
_BLOCKING_KEYS = ["label", "length"]


def _rescale_vectors(vectors: pa.Array) -> np.ndarray:
    """Scale vectors by powers of two so their squares stay in range. Cosine similarity is unchanged."""
    matrix = lists_to_matrix(vectors).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _project_onto_axes(vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Normalize vectors and project them onto `axes`. Skip the projection if the dimensions differ."""
    return (
        normalize_rows(vectors) @ axes
        if vectors.shape[1] == len(axes)
        else normalize_rows(vectors)
    )


def _compute_principal_axes(points_df: DataFrame) -> np.ndarray:
    """Return the principal axes as columns, ordered by descending second moment.

    The axes are fitted on the normalized vectors with the most common dimensionality.
    """
    mode_row = (
        points_df.groupBy("length").count().orderBy(desc("count"), "length").first()
    )
    n_dims = mode_row.length if mode_row else 0

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        normalized = (
            normalize_rows(_rescale_vectors(batch["vector"]))
            for batch in batches
            if len(batch)
        )
        if np.ndim(gram_matrix := sum(matrix.T @ matrix for matrix in normalized)):
            yield pa.record_batch(
                {"row": np.arange(n_dims), "values": matrix_to_lists(gram_matrix)}
            )

    vectors_df = points_df.filter(col("length") == n_dims).select("vector")
    moments_df = vectors_df.mapInArrow(
        compute_partial_moments, "row bigint, values array<double>"
    )
    return (
        np.linalg.eigh(sum_partial_rows(moments_df, (n_dims, n_dims)))
        .eigenvectors[:, ::-1]
        .copy()
    )


def find_candidate_rows(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of the projected unit vectors on each side whose similarity could reach `threshold`."""
    rows, columns = np.arange(len(left)), np.arange(len(right))
    dot_products, start, end = 0.0, 0, PREFILTER_DIMENSIONS
    while start < left.shape[1] and len(rows):
        dot_products = (
            dot_products + left[rows, start:end] @ right[columns, start:end].T
        )
        suffix_norms = (
            np.linalg.norm(suffix, axis=1)
            for suffix in (left[rows, end:], right[columns, end:])
        )
        is_candidate = dot_products + np.outer(*suffix_norms) >= threshold - _EPSILON
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        rows, columns = rows[row_mask], columns[column_mask]
        dot_products, start, end = (
            dot_products[np.ix_(row_mask, column_mask)],
            end,
            2 * end,
        )
    return rows, columns


def _find_similar_pairs(
    vectors: np.ndarray, first_tile_size: int, axes: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of matching index pairs between two tiles, or within the tile if there is only one."""
    projected = _project_onto_axes(vectors, axes)
    squared_norms = np.square(vectors).sum(axis=1)
    for start in range(0, first_tile_size, _ROWS_PER_BATCH):
        right_start = first_tile_size if first_tile_size < len(vectors) else start
        block = projected[start : min(start + _ROWS_PER_BATCH, first_tile_size)]
        rows, columns = find_candidate_rows(block, projected[right_start:], threshold)
        rows = rows + start
        columns = columns + right_start
        similarities = (
            vectors[rows]
            @ vectors[columns].T
            / np.sqrt(np.outer(squared_norms[rows], squared_norms[columns]))
        )
        left, right = np.nonzero(
            (similarities >= threshold) & (rows[:, None] < columns)
        )
        yield rows[left], columns[right]


def _compare_tiles(points: pa.Table, axes: np.ndarray, threshold: float) -> pa.Table:
    """Return the match count and local component root id for each matched point in one or two tiles."""
    points = points.sort_by("tile")
    tile_ids = points["tile"].to_numpy()
    copy_counts = points["copies"].to_numpy()
    vectors = _rescale_vectors(points["vector"].combine_chunks())
    all_indices = roots = np.arange(len(points))
    n_links = np.zeros(len(points), np.int64)
    for left, right in _find_similar_pairs(
        vectors, np.count_nonzero(tile_ids == tile_ids[0]), axes, threshold
    ):
        np.add.at(n_links, left, copy_counts[right])
        np.add.at(n_links, right, copy_counts[left])
        roots = find_component_roots(
            len(points), np.r_[left, all_indices], np.r_[right, roots]
        )
    link_counts = points.select(["point", "first_id"]).append_column(
        "n_links", pa.array(n_links)
    )
    return link_counts.append_column("joins", points["first_id"].take(roots)).filter(
        n_links > 0
    )


def _threshold_to_radius(threshold: float) -> float:
    """Convert a cosine threshold to the maximum Euclidean distance between matching unit vectors."""
    return math.sqrt(2 * (1 - threshold + _EPSILON))


def _grid_cell(coordinate: Column, threshold: float) -> Column:
    return floor(coordinate / max(_threshold_to_radius(threshold) / 2, 0.01))


def _assign_tiles(
    points_df: DataFrame, axes: np.ndarray, threshold: float, tile_rows: int
) -> DataFrame:
    """Add the leading principal coordinates as `place`, and a `tile` id assigned in grid cell order."""

    @arrow_udf("array<double>")
    def compute_leading_coords(vectors: pa.Array) -> pa.Array:
        coords = np.zeros((len(vectors), BOUNDING_BOX_DIMENSIONS))
        lengths = vectors.value_lengths().to_numpy()
        for length in np.unique(lengths):
            projected = _project_onto_axes(
                _rescale_vectors(vectors.filter(lengths == length)), axes
            )
            coords[lengths == length, :length] = projected[:, :BOUNDING_BOX_DIMENSIONS]
        return matrix_to_lists(coords)

    cells = (
        _grid_cell(col("place")[dim], threshold)
        for dim in range(BOUNDING_BOX_DIMENSIONS)
    )
    sort_keys = [*_BLOCKING_KEYS, *cells, "first_id"]
    projected_df = points_df.withColumn("place", compute_leading_coords("vector"))
    sorted_df = projected_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    tile_id = call_function("div", monotonically_increasing_id(), lit(tile_rows))
    return materialize(sorted_df.withColumn("tile", tile_id), "tiles")


def _build_tile_pairs(tiled_df: DataFrame, threshold: float) -> DataFrame:
    """Pair each tile with itself and with later tiles within the search radius.

    Returns one row for each `tile` in a pair, with the pair's key in the `meeting` column.
    """

    def box_corner(agg_func) -> Column:
        return array(
            *(agg_func(col("place")[dim]) for dim in range(BOUNDING_BOX_DIMENSIONS))
        )

    boxes_df = tiled_df.groupBy(*_BLOCKING_KEYS, "tile").agg(
        box_corner(F.min).alias("low"), box_corner(F.max).alias("high")
    )
    boxes_df = materialize(boxes_df, "boxes")
    box = struct("tile", "low", "high")
    radius = _threshold_to_radius(threshold)
    start_cell = _grid_cell(col("low")[0], threshold)
    probe_cells = sequence(start_cell, _grid_cell(col("high")[0] + radius, threshold))
    candidates_df = salted_join(
        boxes_df.select(
            *_BLOCKING_KEYS, explode(probe_cells).alias("slab"), box.alias("a")
        ),
        boxes_df.select(*_BLOCKING_KEYS, start_cell.alias("slab"), box.alias("b")),
        [*_BLOCKING_KEYS, "slab"],
        spread="a.tile",
    )
    a, b = col("a"), col("b")
    gaps = [
        greatest(
            a["low"][dim] - b["high"][dim], b["low"][dim] - a["high"][dim], lit(0.0)
        )
        for dim in range(BOUNDING_BOX_DIMENSIONS)
    ]
    pairs_df = candidates_df.filter(
        (a["tile"] <= b["tile"]) & (sum(gap * gap for gap in gaps) <= radius**2)
    )
    tile_pair = array_distinct(array(a["tile"], b["tile"]))
    return pairs_df.select(
        *_BLOCKING_KEYS, tile_pair.alias("meeting"), explode(tile_pair).alias("tile")
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = 0.98, tile_rows: int = 2048
) -> DataFrame:
    """Return `(vec_id, n_links, component_id, kept)` for each `(vec_id, embedding, label)` row.

    Two rows match if they have the same label and dimensionality and their double-precision cosine
    similarity is at least `threshold`. `n_links` counts a row's direct matches. `component_id` is
    the minimum id in its connected component, and `kept` is true for that id. No task holds more
    than two tiles.

    A row has no matches if its id, label or vector is null, or if the vector is empty, all zeros or
    contains a null or non-finite value. Rows with a null id are kept, with a null `component_id`.
    Duplicate rows match each other, and rows with the same id share a component. Extra columns are
    ignored, and empty input returns no rows.
    """
    vector = col("embedding")
    vec_id = col("vec_id").cast("long").alias("vec_id")
    is_valid = forall(vector, lambda x: F.abs(x) < math.inf) & exists(
        vector, lambda x: x != 0
    )
    fingerprint = array(xxhash64("label", vector), xxhash64(lit(1), "label", vector))
    point_key = when(
        vec_id.isNotNull() & col("label").isNotNull() & is_valid, fingerprint
    )
    keyed_df = embeddings.select(
        vec_id, "label", vector.alias("vector"), point_key.alias("point")
    )
    points_df = (
        keyed_df.dropna(subset="point")
        .groupBy("point", "label", "vector")
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
    )
    points_df = materialize(points_df.withColumn("length", size("vector")), "points")

    axes = _compute_principal_axes(points_df)
    tiled_df = _assign_tiles(points_df, axes, threshold, tile_rows)
    matches_df = (
        tiled_df.drop("place")
        .join(_build_tile_pairs(tiled_df, threshold), [*_BLOCKING_KEYS, "tile"])
        .groupBy(*_BLOCKING_KEYS, "meeting")
        .applyInArrow(
            lambda table: _compare_tiles(table, axes, threshold),
            "point array<bigint>, first_id bigint, n_links bigint, joins bigint",
        )
    )
    matches_df = materialize(matches_df, "meetings")

    exact_matches_df = points_df.select(
        "point", "first_id", (col("copies") - 1).alias("n_links")
    )
    totals_df = (
        matches_df.drop("joins")
        .union(exact_matches_df.filter(col("n_links") > 0))
        .groupBy("point", "first_id")
        .agg(F.sum("n_links").alias("n_links"))
    )
    counts_df = lookup(
        keyed_df,
        materialize(totals_df, "totals"),
        ["point"],
        spread="vec_id",
        how="left",
    )
    counts_df = materialize(counts_df.select("vec_id", "first_id", "n_links"), "counts")
    edges_df = matches_df.select("first_id", "joins").union(
        counts_df.select("first_id", "vec_id")
    )
    components_df = connected_components(
        edges_df.filter(col("first_id") != col("joins"))
    )
    component_id = coalesce("component", "vec_id")
    components_df = broadcast_if_small(components_df.toDF("vec_id", "component"))
    return counts_df.join(components_df, "vec_id", "left").select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )
