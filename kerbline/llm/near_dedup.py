"""Near-duplicate clustering with LSH banding of DartMinHash signatures.

1. Compute a signature for each text, and deduplicate texts that have identical shingles.
2. Split signatures into bands. A bucket holds the documents that match in a band, and its leader
   is their minimum id. All buckets with the same leader form a *canopy*, so that two documents
   are compared about once, however many bands they share.
3. Each task computes exact similarities within a canopy and emits a spanning forest rather than
   all pairs. Oversized canopies are split into blocks, with the leader replicated to each. This
   connects a large cluster of near-duplicates in linear time.
4. In a large canopy, a document with too many unique shingles provably has no match. Counting
   these prunes texts that only share a template, also in linear time.
5. Remaining documents outside the canopy's largest cluster are compared with all the others, one
   block pair at a time. Bucket sizes are therefore never capped, and every candidate is verified.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.llm.arrays import to_binary_array, mix64, sum_runs
from kerbline.llm.corpus import (
    Columns,
    map_chunks,
    settle,
    select_texts,
    bloom_filter_texts,
)
from kerbline.llm.dart_sketch import build_shingle_sets, compute_signatures
from kerbline.operators.components import connected_components
from kerbline.operators.ranking import first_per_group
from kerbline.operators.slices import skew_join

_SKETCHES_SCHEMA = "doc_id long, content binary, weight long, buckets array<long>"

# A block holds fewer documents if they average more shingles than this.
_SHINGLES_PER_DOCUMENT = 512


def find_near_duplicates(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 32,
    band_size: int = 4,
    min_bands: int = 3,
    block_docs: int = 512,
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the cluster's minimum id) and ``kept`` per document.

    A cluster is a connected component of matching pairs: those whose lowercased word shingles,
    weighted by count, have a weighted Jaccard similarity of at least ``threshold``. Every match is
    verified on the texts. With the defaults, the false negative rate at the threshold is 1 in
    70,000.

    Null, empty and blank texts form one cluster. A text shorter than a shingle only matches texts
    with the same words, and long texts are not truncated. Rows with the same id produce a single
    result with their minimum ``class_id``. Rows with a null id are dropped, other columns are
    ignored, and empty input returns an empty result.

    Args:
        bands: The number of LSH bands, each with ``band_size`` signature values.
        min_bands: The minimum number of bands a document must share with others to be a
            candidate. This keeps texts that only share boilerplate out of the canopies.
        block_docs: The approximate maximum documents per block. It does not affect the result.
    """
    if not 0 < threshold <= 1 or not 1 <= min_bands <= bands:
        raise ValueError(
            "threshold must lie in (0, 1], and min_bands between 1 and bands"
        )
    texts = select_texts(docs)
    sketch_fn = partial(
        _compute_sketches, shingle_words=shingle_words, bands=bands, band_size=band_size
    )
    sketches = settle(map_chunks(texts, sketch_fn, _SKETCHES_SCHEMA))
    distinct_sketches = settle(first_per_group(sketches, ["content"], ["doc_id"]))

    members = _build_canopies(distinct_sketches, min_bands, block_docs)
    find_links = partial(
        _find_similarity_links, shingle_words=shingle_words, threshold=threshold
    )
    links = find_links(
        _build_diagonal_tiles(members), bloom_filter_texts(texts, members)
    )
    components = connected_components(links, "node", "root")
    clusters = _assign_class_ids(distinct_sketches, components)
    multi_block_members = members.filter(F.col("blocks") > 1)
    if not multi_block_members.isEmpty():
        clustered_members = _assign_class_ids(
            _with_shared_weight(multi_block_members, texts, shingle_words), components
        )
        candidates = _filter_link_candidates(settle(clustered_members), threshold)
        # These links connect whole clusters, so they form a small separate graph.
        cluster_links = find_links(
            _block_pairs(candidates, block_docs), bloom_filter_texts(texts, candidates)
        )
        clusters = _merge_class_ids(
            clusters, connected_components(cluster_links, "node", "root")
        )

    clusters = settle(clusters.select("content", "class_id"))
    doc_hashes = sketches.select("doc_id", "content")
    return (
        skew_join(doc_hashes, clusters, "content", split_by=["doc_id"])
        .groupBy("doc_id")
        .agg(F.min("class_id").alias("class_id"))
        .withColumn("kept", F.col("doc_id") == F.col("class_id"))
    )


def _compute_sketches(
    rows: pa.RecordBatch, shingle_words: int, bands: int, band_size: int
) -> Columns:
    shingle_sets = build_shingle_sets(rows["text"], shingle_words)
    signatures = compute_signatures(shingle_sets, bands * band_size).reshape(
        len(rows), band_size, bands
    )
    buckets = mix64(np.arange(1, bands + 1, dtype=np.uint64))
    for band_row in range(band_size):
        buckets = mix64(buckets + signatures[:, band_row])
    shingle_hashes = mix64(shingle_sets.elements) + mix64(
        shingle_sets.weights.view(np.uint64)
    )
    content_hashes = np.column_stack(
        [
            sum_runs(mix64(hashes), shingle_sets.bounds)
            for hashes in (shingle_hashes, ~shingle_hashes)
        ]
    )
    row_offsets = np.arange(len(rows) + 1)
    return {
        "doc_id": rows["doc_id"],
        "content": to_binary_array(content_hashes.reshape(-1), row_offsets * 2),
        "weight": shingle_sets.totals,
        "buckets": pa.ListArray.from_arrays(
            row_offsets * bands, buckets.view(np.int64).reshape(-1)
        ),
    }


def _build_canopies(sketches: DataFrame, min_bands: int, block_docs: int) -> DataFrame:
    """Return each member's ``leader``, ``doc_id`` and ``weight``, and its canopy's ``blocks``."""
    doc_buckets = sketches.select(
        "doc_id", "weight", F.explode("buckets").alias("bucket")
    )
    leaders = settle(
        doc_buckets.groupBy("bucket")
        .agg(F.min("doc_id").alias("leader"), F.count("*").alias("size"))
        .filter(F.col("size") > 1)
        .drop("size")
    )
    members = settle(
        skew_join(doc_buckets, leaders, "bucket", split_by=["doc_id"])
        .groupBy("doc_id", "weight")
        .agg(
            F.collect_set("leader").alias("leaders"), F.count("*").alias("shared_bands")
        )
        .filter(F.col("shared_bands") >= min_bands)
        .select(F.explode("leaders").alias("leader"), "doc_id", "weight")
    )
    block_counts = settle(
        members.groupBy("leader")
        .agg(_blocks_needed(block_docs).alias("blocks"), F.count("*").alias("size"))
        .filter(F.col("size") > 1)
        .drop("size")
    )
    return settle(skew_join(members, block_counts, "leader", split_by=["doc_id"]))


def _blocks_needed(block_docs: int) -> Column:
    return F.ceil(
        F.greatest(F.count("*"), F.sum("weight") / _SHINGLES_PER_DOCUMENT) / block_docs
    )


def _block_id() -> Column:
    return F.pmod(F.xxhash64("leader", "doc_id"), F.col("blocks"))


def _build_diagonal_tiles(members: DataFrame) -> DataFrame:
    """Assign members to single-block tiles, replicating the leader to all its canopy's blocks."""
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    tiles = F.when(F.col("doc_id") == F.col("leader"), all_blocks).otherwise(
        F.array(_block_id())
    )
    return members.select(
        "doc_id", F.col("doc_id").alias("node"), "leader", tiles.alias("tiles")
    )


def _assign_class_ids(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("class_id", F.coalesce("root", "doc_id")).drop("root")


def _merge_class_ids(rows: DataFrame, components: DataFrame) -> DataFrame:
    lookup = components.withColumnRenamed("node", "class_id")
    merged = skew_join(rows, lookup, "class_id", "left", split_by=["doc_id"])
    return merged.withColumn("class_id", F.coalesce("root", "class_id"))


def _with_shared_weight(
    members: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    """Add ``shared``, the total weight of a member's shingles that also occur in another member."""

    def explode_shingles(rows: pa.RecordBatch) -> Columns:
        shingle_sets = build_shingle_sets(rows["text"], shingle_words)
        return {
            "shingle": shingle_sets.elements.view(np.int64),
            "doc_id": np.repeat(
                rows["doc_id"].to_numpy(), np.diff(shingle_sets.bounds)
            ),
            "uses": shingle_sets.weights,
        }

    member_texts = (
        bloom_filter_texts(texts, members)
        .repartition("doc_id")
        .join(members, "doc_id", "left_semi")
    )
    unshared_weights = (
        map_chunks(
            member_texts, explode_shingles, "shingle long, doc_id long, uses long"
        )
        .groupBy("shingle")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.min("uses").alias("uses"),
            F.count("*").alias("n"),
        )
        .filter(F.col("n") == 1)
        .groupBy("doc_id")
        .agg(F.sum("uses").alias("unshared"))
    )
    shared_weight = F.col("weight") - F.zeroifnull("unshared")
    return members.join(unshared_weights, "doc_id", "left").withColumn(
        "shared", shared_weight
    )


def _filter_link_candidates(members: DataFrame, threshold: float) -> DataFrame:
    """Keep members that could match, and flag those ``outside`` their canopy's largest cluster.

    The similarity upper bound assumes that the other document contains all of the member's shared
    weight and has the lowest total weight possible in the canopy.
    """
    largest_cluster = F.max_by("class_id", F.struct("size", "class_id"))
    canopy_stats = settle(
        members.groupBy("leader", "class_id")
        .agg(F.count("*").alias("size"), F.min("weight").alias("lightest"))
        .groupBy("leader")
        .agg(largest_cluster.alias("main"), F.min("lightest").alias("lightest"))
    )
    min_union_weight = (
        F.col("weight") + F.greatest("lightest", "shared") - F.col("shared")
    )
    is_outside = (F.col("class_id") != F.col("main")).alias("outside")
    return settle(
        skew_join(members, canopy_stats, "leader", split_by=["doc_id"])
        .filter(F.col("shared") / min_union_weight >= threshold)
        .select("leader", "doc_id", "class_id", "weight", is_outside)
    )


def _block_pairs(members: DataFrame, block_docs: int) -> DataFrame:
    """Assign members to block-pair tiles that include at least one ``outside`` block.

    Blocks of members outside the largest cluster are numbered first.
    """
    canopy_window = Window.partitionBy("leader")
    is_outside = F.col("outside")
    side_key = F.struct("leader", "outside").alias("side")
    blocks_per_side = members.groupBy("leader", "outside").agg(
        _blocks_needed(block_docs).alias("blocks")
    )
    block_counts = blocks_per_side.select(
        side_key,
        "blocks",
        F.sum("blocks").over(canopy_window).alias("all"),
        F.sum(F.when(is_outside, F.col("blocks"))).over(canopy_window).alias("outer"),
    )
    sides_to_compare = settle(block_counts.filter(F.isnotnull("outer")))
    joined = skew_join(
        members.select("*", side_key), sides_to_compare, "side", split_by=["doc_id"]
    )
    block = _block_id() + F.when(is_outside, 0).otherwise(F.col("outer"))
    paired_blocks = F.sequence(
        F.lit(0), F.when(is_outside, F.col("all")).otherwise(F.col("outer")) - 1
    )
    tiles = F.transform(
        paired_blocks,
        lambda other: F.least(block, other) * F.col("all") + F.greatest(block, other),
    )
    return joined.select(
        "doc_id", F.col("class_id").alias("node"), "leader", tiles.alias("tiles")
    )


def _find_similarity_links(
    placed: DataFrame, texts: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Group texts by tile, and link each ``node`` to the minimum of its connected component."""

    def find_tile_links(tile: pa.Table) -> pa.Table:
        tile = (
            tile.group_by(["node", "text"], use_threads=False)
            .aggregate([])
            .sort_by("node")
        )
        shingle_sets = build_shingle_sets(tile["text"].combine_chunks(), shingle_words)
        nodes = tile["node"].to_numpy()
        roots = nodes[
            _label_connected_components(shingle_sets.similarities() >= threshold)
        ]
        return pa.table({"node": nodes[nodes != roots], "root": roots[nodes != roots]})

    tiles = placed.join(texts, "doc_id").select(
        "leader", F.explode("tiles").alias("tile"), "node", "text"
    )
    return settle(
        tiles.groupBy("leader", "tile").applyInArrow(
            find_tile_links, "node long, root long"
        )
    )


def _label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index connected to each row of a symmetric, reflexive adjacency matrix."""
    roots = np.arange(len(adjacency), dtype=np.int32)
    while True:
        min_roots = np.where(adjacency, roots, len(roots)).min(axis=1)
        if (min_roots == roots).all():
            return roots
        roots = min_roots[min_roots]
