"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard similarity.

The resulting groups match an all-pairs comparison within each bucket, but no bucket is ever collected
or expanded into pairs:

1. Documents with identical shingle sets are linked directly, and one representative is used for the
   remaining steps.
2. Each bucket member is compared with the bucket's pivot, its most central member. This resolves a
   group of near duplicates with about one comparison per document.
3. Buckets whose members still span multiple groups go through an exact prefix filter (Xiao et al.,
   "Efficient similarity joins for near duplicate detection", 2008), which prunes documents that only
   share a passage. The few remaining documents are compared with all of their candidate matches.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    least,
    lit,
    mode,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from keytally.execution import register_module_by_value
from keytally.llm.arrays import rebatch_by_bytes
from keytally.llm.documents import select_id_and_text, pack_documents, unpack_documents
from keytally.llm.shingles import CirculantMinHash, compute_shingle_sets
from keytally.operators.components import connected_components
from keytally.operators.joins import (
    broadcast_if_small,
    lookup,
    with_group_totals,
    semi_join_keys,
    without_keys,
)
from keytally.sources.scratch import materialize

register_module_by_value(__name__)

# Target size of a panel: the documents a task holds in memory while it streams their candidates.
PANEL_DOCUMENTS = 128

# Target number of candidates per hash-partitioned slice. Slices grow once a panel has `MAX_SLICES`.
SLICE_DOCUMENTS = 64
MAX_SLICES = 8192


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard similarity threshold and LSH parameters for candidate generation.

    With the default bands, a pair at exactly 75% similarity is missed with probability about 2e-6.
    """

    percent: int = 75
    shingle_words: int = 5
    n_bands: int = 48
    band_width: int = 5
    seed: int = 0

    def is_reached(self, n_common, n_left, n_right):
        """Return whether this overlap and these set sizes meet the threshold. Accepts numbers or columns."""
        return 100 * n_common >= self.percent * (n_left + n_right - n_common)


def _compute_signatures(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    minhash = None
    for batch in rebatch_by_bytes(batches):
        minhash = minhash or CirculantMinHash(
            similarity.n_bands, similarity.band_width, similarity.seed
        )
        shingle_sets = list(
            compute_shingle_sets(batch["text"], similarity.shingle_words)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                "fingerprint": pa.array(
                    map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                ),
                "buckets": pa.array(
                    map(minhash.buckets, shingle_sets), pa.list_(pa.int64())
                ),
            }
        )


def _compute_shingles(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches):
        shingle_sets = [
            shingles.view(np.int64)
            for shingles in compute_shingle_sets(batch["text"], width)
        ]
        yield batch.drop_columns("text").append_column(
            "shingles", pa.array(shingle_sets, pa.list_(pa.int64()))
        )


def _verify_candidates(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Link groups by exact Jaccard similarity. In each slice, panel rows must precede candidate rows."""

    def iter_documents():
        for batch in rebatch_by_bytes(batches):
            columns = (
                batch[name].to_pylist() for name in ("slice", "is_rival", "group")
            )
            yield from zip(
                *columns, compute_shingle_sets(batch["text"], similarity.shingle_words)
            )

    def is_similar(left: np.ndarray, right: np.ndarray) -> bool:
        n_common = np.count_nonzero(
            left.take(left.searchsorted(right), mode="clip") == right
        )
        return similarity.is_reached(n_common, len(left), len(right))

    def to_record_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.array(links, np.int64).reshape(-1, 2).T), ["left", "right"]
        )

    links = []
    for _, slice_rows in groupby(iter_documents(), itemgetter(0)):
        panel = {}
        for _, is_candidate, group, shingles in slice_rows:
            if not is_candidate:
                panel.setdefault(group, []).append(shingles)
                continue
            matched_groups = [
                other_group
                for other_group, shingle_sets in panel.items()
                if other_group != group
                and any(is_similar(panel_set, shingles) for panel_set in shingle_sets)
            ]
            links += [(group, other_group) for other_group in matched_groups]
            for other_group in matched_groups[1:]:
                panel[matched_groups[0]] += panel.pop(other_group)
            if len(links) >= 1 << 16:
                yield to_record_batch(links)
                links = []
    yield to_record_batch(links)


def _has_multiple_values(column: str) -> Column:
    return F.min(column) != F.max(column)


def _hash_partition_id(n_partitions: Column) -> Column:
    return pmod(F.hash("doc_id").cast("long"), n_partitions)


def _find_verified_links(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each candidate with its panel and return the verified links between groups.

    `candidates` has columns `(panel, is_rival, doc_id, group)`; `is_rival` is false for panel members.
    """
    n_slices = least(ceil(count("*") / SLICE_DOCUMENTS), lit(MAX_SLICES))
    with_slice_counts = with_group_totals(
        candidates, ["panel"], "doc_id", {"n_slices": n_slices}
    )
    slice_id = _hash_partition_id(col("n_slices"))
    all_slice_ids = sequence(lit(0), col("n_slices") - 1)
    target_slice_ids = when(col("is_rival"), array(slice_id)).otherwise(all_slice_ids)
    partitioned = (
        texts.join(with_slice_counts, "doc_id")
        .withColumn("number", explode(target_slice_ids))
        .select(xxhash64("panel", "number").alias("slice"), "is_rival", "group", "text")
        .repartition("slice")
        .sortWithinPartitions("slice", "is_rival")
    )
    links = partitioned.mapInArrow(
        partial(_verify_candidates, similarity), "left bigint, right bigint"
    )
    return materialize(links, "links")


def _find_shared_buckets(signatures: DataFrame) -> DataFrame:
    """Return `(bucket, doc_id, pivot)` for buckets that contain more than one document.

    The pivot is the member with the largest total bucket size. Among near duplicates, this is the
    least modified document.
    """
    entries = signatures.select("doc_id", explode("buckets").alias("bucket"))
    shared = with_group_totals(
        entries,
        ["bucket"],
        "doc_id",
        {"size": count("*")},
        _has_multiple_values("doc_id"),
    )
    centrality = F.sum("size").over(Window.partitionBy("doc_id")).alias("centrality")
    members = materialize(shared.select("bucket", "doc_id", centrality), "members")
    pivot = F.max(struct("centrality", "doc_id"))["doc_id"]
    with_pivots = with_group_totals(members, ["bucket"], "doc_id", {"pivot": pivot})
    return materialize(with_pivots.drop("centrality"), "buckets")


def _build_pivot_candidates(buckets: DataFrame) -> DataFrame:
    """Build a single-document panel per pivot, with the other members of its buckets as candidates."""
    candidates = buckets.select(
        col("pivot").alias("panel"),
        (col("doc_id") != col("pivot")).alias("is_rival"),
        "doc_id",
        col("doc_id").alias("group"),
    )
    return materialize(candidates.distinct(), "trials")


def _with_group_id(df: DataFrame, links: DataFrame) -> DataFrame:
    """Add a `group` column with the minimum id in each document's connected component."""
    groups = broadcast_if_small(connected_components(links).toDF("doc_id", "group"))
    return df.join(groups, "doc_id", "left").withColumn(
        "group", coalesce("group", "doc_id")
    )


def _find_unresolved_documents(buckets: DataFrame, links: DataFrame) -> DataFrame:
    """Return `(doc_id, group)` for non-pivot members of buckets where those members span multiple groups."""
    members = _with_group_id(buckets.filter(col("doc_id") != col("pivot")), links)
    unresolved = with_group_totals(
        members, ["bucket"], "doc_id", {}, _has_multiple_values("group")
    )
    return materialize(unresolved.select("doc_id", "group").distinct(), "unsettled")


def _compute_prefix_shingles(
    unresolved: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each document's prefix: the shingles that could be the rarest one shared with a match.

    Only shingles that occur in multiple groups are considered. If a shingle is the rarest one shared,
    the overlap is bounded by its `reach`: the number of such shingles in the document that are at
    least as frequent.
    """
    unresolved_texts = texts.join(broadcast_if_small(unresolved), "doc_id")
    shingle_sets = unresolved_texts.select(
        "doc_id", "group", xxhash64("text").alias("version"), "text"
    ).mapInArrow(
        partial(_compute_shingles, similarity.shingle_words),
        "doc_id bigint, group bigint, version bigint, shingles array<bigint>",
    )
    size = F.size("shingles").cast("long").alias("size")
    shingle = explode("shingles").alias("shingle")
    postings = materialize(shingle_sets, "sets").select(
        "doc_id", "group", "version", size, shingle
    )
    shared = with_group_totals(
        postings,
        ["shingle"],
        "doc_id",
        {"n": count("*")},
        _has_multiple_values("group"),
    )
    frequency_window = Window.partitionBy("doc_id", "version").orderBy(
        desc("n"), "shingle"
    )
    ranked = shared.withColumn(
        "reach", row_number().over(frequency_window).cast("long")
    )
    is_in_prefix = similarity.is_reached(col("reach"), col("size"), col("reach"))
    return materialize(ranked.filter(is_in_prefix).drop("version", "n"), "prefixes")


def _find_probe_documents(
    prefixes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return documents that may still have a match, with their `shingles` and the most frequent as `anchor`.

    A link connects two different groups, so at least one endpoint is outside any shingle's largest
    group, and that group can be skipped.
    """
    aggregations = {
        "leader": mode("group", True),
        "least_size": F.min("size"),
        "n": count("*"),
    }
    probes = (
        with_group_totals(
            prefixes, ["shingle"], "doc_id", aggregations, _has_multiple_values("group")
        )
        .filter(col("group") != col("leader"))
        .filter(similarity.is_reached(col("reach"), col("size"), col("least_size")))
        .groupBy("doc_id", "group")
        .agg(
            collect_set("shingle").alias("shingles"),
            F.max(struct("n", "shingle"))["shingle"].alias("anchor"),
        )
    )
    return materialize(probes, "challenges")


def _build_remaining_candidates(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Group probes into panels by anchor, with documents that share a prefix shingle as candidates."""
    n_panels = ceil(count("*") / PANEL_DOCUMENTS)
    with_panel_counts = with_group_totals(
        probes, ["anchor"], "doc_id", {"n_panels": n_panels}
    )
    panel_id = xxhash64("anchor", _hash_partition_id(col("n_panels")))
    panels = materialize(with_panel_counts.withColumn("panel", panel_id), "panels")
    panel_shingles = panels.select(
        "panel", explode("shingles").alias("shingle")
    ).distinct()
    prefix_matches = lookup(
        prefixes, materialize(panel_shingles, "wanted"), ["shingle"], spread="doc_id"
    )
    candidates = panels.select(
        "panel", lit(False).alias("is_rival"), "doc_id", "group"
    ).union(prefix_matches.select("panel", lit(True), "doc_id", "group").distinct())
    return materialize(candidates, "trials")


def find_near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `(doc_id, n_shingles, component_id, kept)` for each `(doc_id, text)` row.

    Documents are linked if the Jaccard similarity of their full shingle sets is at least
    `similarity.percent`. `component_id` is the minimum id in the connected component, and `kept` is
    true for the document with that id.

    Null texts and texts without words are never linked. Rows with a null id are also never linked,
    and are kept with a null component. Rows that share an id are treated as one document, which can
    be linked through any of its texts. Other columns are ignored, and empty input returns no rows.
    """
    documents = select_id_and_text(documents)
    schema = (
        "doc_id bigint, n_shingles bigint, fingerprint binary, buckets array<bigint>"
    )
    signatures = materialize(
        documents.mapInArrow(partial(_compute_signatures, similarity), schema),
        "signatures",
    )
    linkable = signatures.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))

    min_id_agg = {"first": F.min("doc_id")}
    identical = with_group_totals(
        linkable, ["fingerprint"], "doc_id", min_id_agg, _has_multiple_values("doc_id")
    )
    exact_duplicates = identical.filter(col("doc_id") != col("first")).select(
        "doc_id", "first", "fingerprint"
    )
    exact_duplicates = materialize(exact_duplicates, "copies")
    buckets = _find_shared_buckets(
        without_keys(linkable, exact_duplicates, ["doc_id", "fingerprint"])
    )

    candidates = _build_pivot_candidates(buckets)
    texts = materialize(
        semi_join_keys(documents, candidates, ["doc_id"]).distinct(), "candidates"
    )
    texts = texts.filter(col("text").rlike(r"[^\x20\x09-\x0D]"))
    links = _find_verified_links(candidates, texts, similarity)

    if (unresolved := _find_unresolved_documents(buckets, links)).count():
        prefixes = _compute_prefix_shingles(unresolved, texts, similarity)
        if (probes := _find_probe_documents(prefixes, similarity)).count():
            candidates = _build_remaining_candidates(probes, prefixes)
            links = links.union(
                _find_verified_links(
                    candidates,
                    semi_join_keys(texts, candidates, ["doc_id"]),
                    similarity,
                )
            )

    grouped = _with_group_id(
        signatures, links.union(exact_duplicates.select("doc_id", "first"))
    )
    is_kept = col("doc_id").eqNullSafe(col("group")).alias("kept")
    return grouped.select(
        "doc_id", "n_shingles", col("group").alias("component_id"), is_kept
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `find_near_duplicate_groups` marks as kept, with all their columns.

    Rows with the same id and text are deduplicated. Only rows with a duplicate id are shuffled.
    """
    groups = find_near_duplicate_groups(documents, similarity).filter(
        col("doc_id").isNotNull()
    )
    id_counts = groups.groupBy("doc_id", "kept").count()
    affected_ids = materialize(
        id_counts.filter(~col("kept") | (col("count") > 1)), "affected"
    )
    packed = pack_documents(
        documents, col("doc_id").cast("long").alias("doc_id"), "text"
    )
    deduplicated = semi_join_keys(
        packed, affected_ids.filter("kept"), ["doc_id"]
    ).dropDuplicates(["doc_id", "text"])
    return unpack_documents(
        without_keys(packed, affected_ids, ["doc_id"]).unionByName(deduplicated)
    )
