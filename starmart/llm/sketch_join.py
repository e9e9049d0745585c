"""Pigeonhole similarity join on parity sketches, with exact verification of candidate pairs.

The input is a materialized table of distinct sets: ``node``, ``size``, ``shingles``, ``bits`` and
``sketches``. Sets with a matching segment form a bucket, and every linked pair shares a bucket.
Buckets are never exploded into all their pairs. Members are first compared with a single pivot,
which resolves a near-duplicate group of any size in linear time. The remaining pairs are filtered
in tiles of bounded size.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.frames import stored
from starmart.llm.parity_sketches import Similarity, fold_sketches
from starmart.operators.lookup import lookup

# Approximate number of sets per block. A tile is a pair of blocks.
BLOCK = 512
# Pivot rounds are only an optimization: any sets they leave unlinked are compared in the tiles.
PIVOT_ROUNDS = 3

_PIVOT = "max(struct(typicality, node)) AS pivot"


def assign_buckets(sets: DataFrame) -> DataFrame:
    """Give each ``node`` a bucket ``key`` per shared segment among its ``allowed + 1`` rarest.

    This prefix filter skips segments that are empty or contain only boilerplate. ``typicality`` is
    highest for the set with the most widely shared segments, which among copies is the original.
    """
    n_segments = F.expr(
        "aggregate(sketches, 0, (n, sketch) -> n + size(sketch.keys)) AS segments"
    )
    sketches = sets.select(
        "node", n_segments, F.posexplode("sketches").alias("band", "sketch")
    )
    spare_sql = "size(sketch.keys) - sketch.allowed - 1 AS spare"
    segments = sketches.selectExpr(
        "node", "segments", "band", spare_sql, "explode(sketch.keys) AS key"
    )
    shared_keys = stored(segments.groupBy("key").count().filter("count > 1"), "shared")
    with_counts = lookup(segments, shared_keys, "key", spread_by="node", how="inner")
    typicality = F.sum("count").over(Window.partitionBy("node")) / F.col("segments")
    frequency_window = Window.partitionBy("node", "band").orderBy(
        F.desc("count"), "key"
    )
    ranked = with_counts.withColumn("typicality", typicality).withColumn(
        "rank", F.row_number().over(frequency_window)
    )
    return stored(
        ranked.filter("rank > spare").select("node", "typicality", "key"), "members"
    )


def find_pivot_links(
    members: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return at most one verified link per ``node``, to its pivot ``other``.

    The pivot is the set with the highest ``typicality`` in the node's buckets. If many nodes fail
    verification against the same pivot, the unmatched nodes pick new pivots among themselves.
    """
    links_by_round = []
    for _ in range(PIVOT_ROUNDS):
        pivots = members.groupBy("key").agg(F.expr(_PIVOT), F.count("*").alias("sets"))
        with_pivots = lookup(
            members, pivots.filter("sets > 1"), "key", spread_by="node", how="inner"
        )
        pairs = with_pivots.groupBy("node").agg(F.max("pivot")["node"].alias("other"))
        checked_pairs = verified(pairs.filter("node != other"), sets, similarity)
        links_by_round.append(checked_pairs.filter("linked").drop("linked"))
        unmatched = checked_pairs.filter("NOT linked")
        if unmatched.groupBy("other").count().filter(F.col("count") > BLOCK).isEmpty():
            break
        members = stored(members.join(unmatched, "node", "semi"), "members")
    return reduce(DataFrame.union, links_by_round)


def find_candidate_pairs(
    members: DataFrame, labels: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return pairs that differ in ``label``, share a bucket and have similar bit sketches.

    Buckets with the same pivot are merged to limit repeat comparisons of pairs that share many
    segments.
    """
    labelled = members.join(labels, "node")
    buckets = labelled.groupBy("key").agg(
        F.expr("max(struct(typicality, node, label)) AS pivot"),
        F.expr("min(label) != max(label) AS mixed"),
    )
    mixed_buckets = stored(buckets.filter("mixed").select("key", "pivot"), "mixed")
    grouped = (
        lookup(members, mixed_buckets, "key", spread_by="node", how="inner")
        .selectExpr("pivot.node AS pivot", "pivot.label AS pivot_label", "node")
        .distinct()
        .join(labels, "node")
        .join(sets.select("node", "size", "bits"), "node")
    )
    tiles = _build_tiles(stored(grouped, "groups"))
    return tiles.mapInArrow(
        partial(_screen_tiles, similarity), "node long, other long"
    ).distinct()


def verified(pairs: DataFrame, sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the ``(node, other)`` pairs with a ``linked`` flag from exact Jaccard similarity."""
    pairs = stored(pairs, "pairs")
    shingles = sets.select("node", "shingles")
    other_ids = pairs.select("other").distinct()
    other_shingles = shingles.toDF("other", "theirs").join(other_ids, "other", "semi")
    with_shingles = lookup(
        pairs, other_shingles, "other", spread_by="node", how="inner"
    ).join(shingles, "node")
    numerator = similarity.threshold.numerator
    denominator = similarity.threshold.denominator
    linked_sql = f"""{denominator + numerator}L * size(array_intersect(shingles, theirs))
                 >= {numerator}L * (size(shingles) + size(theirs)) AS linked"""
    return stored(with_shingles.selectExpr("node", "other", linked_sql), "verified")


def _build_tiles(grouped: DataFrame) -> DataFrame:
    """Hash-partition each group into blocks and pair them, unless both have the pivot's label."""
    block_counts = grouped.groupBy("pivot").agg(
        F.expr(f"ceil(count_if(label != pivot_label) / {BLOCK}) AS loose"),
        F.expr(f"ceil(count_if(label = pivot_label) / {BLOCK}) AS settled"),
    )
    block_sql = "IF(label = pivot_label, loose + pmod(hash(node), settled), pmod(hash(node), loose))"
    paired_block_sql = "explode(sequence(0, loose + IF(block < loose, settled, 0) - 1))"
    return (
        lookup(grouped, block_counts, "pivot", spread_by="node")
        .withColumn("block", F.expr(block_sql))
        .withColumn("met", F.expr(paired_block_sql))
        .groupBy("pivot", F.least("block", "met"), F.greatest("block", "met"))
        .agg(
            F.collect_list(F.struct("node", "label", "size", "block", "bits")).alias(
                "tile"
            )
        )
        .select("tile")
    )


def _screen_tiles(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tile in batch["tile"]:
            if pairs := list(_find_pairs_in_tile(similarity, tile.values)):
                node, other = np.sort(np.concatenate(pairs, axis=1), axis=0)
                yield pa.record_batch({"node": node, "other": other})


def _find_pairs_in_tile(
    similarity: Similarity, tile: pa.StructArray
) -> Iterator[np.ndarray]:
    nodes, labels, sizes, blocks = (field.to_numpy() for field in tile.flatten()[:4])
    bits = fold_sketches(tile.field("bits").to_pylist())
    in_first_block = blocks == blocks.min()
    for i in np.flatnonzero(in_first_block):
        should_compare = nodes > nodes[i] if in_first_block.all() else ~in_first_block
        max_diff = similarity.widest_difference(sizes[i], sizes)
        candidates = np.flatnonzero(
            should_compare & (labels != labels[i]) & (abs(sizes - sizes[i]) <= max_diff)
        )
        matches = candidates[
            np.bitwise_count(bits[candidates] ^ bits[i]).sum(axis=1)
            <= max_diff[candidates]
        ]
        if len(matches):
            yield np.array([np.full(len(matches), nodes[i]), nodes[matches]])
