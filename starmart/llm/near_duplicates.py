"""Near-duplicate document detection using an exact Jaccard similarity join on word shingles.

A coarse parity sketch of every document rules out the majority, which have no near duplicate. Only
the distinct shingle sets of the remaining documents are materialized, joined and verified.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.frames import (
    filter_by_keys,
    stored,
    materialize_and_clean_up,
    materialize_with_row_keys,
)
from starmart.llm.parity_sketches import ShingleSets, Similarity
from starmart.llm.ragged import as_lists, as_structs
from starmart.llm.sketch_join import (
    assign_buckets,
    find_candidate_pairs,
    find_pivot_links,
    verified,
)
from starmart.llm.workers import annotate
from starmart.operators.components import connected_components
from starmart.operators.lookup import lookup

# Segments per sketch, as a multiple of the minimum that the pigeonhole principle requires.
COARSE_SLACK, FINE_SLACK = 1.15, 2.0

_SKETCH_SCHEMA = (
    "size long, digest binary, sketches array<struct<allowed: long, keys: array<long>>>"
)


def find_near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity(), *, count_links: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

    Rows are linked if they meet the similarity threshold, and ``component_id`` is the minimum
    ``doc_id`` in the row's connected component.

    Text is split into words on ASCII whitespace, and only A to Z are lowercased. A text with too
    few words for a shingle is treated as a single shingle. There are no false negatives, and no
    false positives unless 64-bit shingle hashes collide.

    ``count_links`` adds ``n_links``, the number of rows directly linked to each row. Identical sets
    are counted in bulk, but every link between different sets must then be verified, which is
    quadratic in the size of a near-duplicate group.

    Null or blank texts have no shingles and no links. Repeated rows count as duplicates of each
    other. A row with a null id gets the minimum id of its group, if there is one. Only ``doc_id``
    and ``text`` are read.
    """
    columns = [
        "doc_id",
        "size AS n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
    ]
    link_columns = ["coalesce(n_links, 0) AS n_links"] if count_links else []
    groups = materialize_and_clean_up(
        partial(_assign_duplicate_groups, docs, similarity, count_links), "groups"
    )
    return groups.selectExpr(*columns, *link_columns)


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the lowest ``doc_id`` is kept, nulls last. Ties are broken by text hash, then
    arbitrarily. Null and blank texts belong to no group and are always kept.
    """
    groups = materialize_and_clean_up(
        partial(_assign_duplicate_groups, docs, similarity), "groups"
    )
    grouped = groups.dropna(subset="component").withColumn(
        "identity", _row_hash(F.col("text_hash"))
    )
    first_row_hash = F.expr(
        "min(struct(doc_id IS NULL, doc_id, identity)).identity AS identity"
    )
    canonical_hashes = stored(
        grouped.groupBy("component").agg(first_row_hash).select("identity"), "keepers"
    )
    row_hash = _row_hash(F.xxhash64("text"))
    ungrouped_docs = filter_by_keys(docs, row_hash, grouped.select("identity"), "anti")
    canonical_docs = filter_by_keys(
        docs, row_hash, canonical_hashes, "semi"
    ).dropDuplicates(["doc_id", "text"])
    return ungrouped_docs.union(canonical_docs)


def _row_hash(text_hash: Column) -> Column:
    return F.xxhash64("doc_id", text_hash)


def _assign_duplicate_groups(
    docs: DataFrame, similarity: Similarity, count_links: bool = False
) -> DataFrame:
    """Return all rows, with ``component`` and ``component_id`` set for candidate duplicates."""
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    sketched = annotate(
        texts, partial(_compute_coarse_sketches, similarity), _SKETCH_SCHEMA
    ).drop("text")
    sketched = materialize_with_row_keys(sketched, "sketches")
    candidates = stored(_find_candidate_sets(sketched), "suspects")
    candidate_texts = filter_by_keys(
        texts, F.col("text_hash"), candidates.select("text_hash"), "semi"
    )
    schema = f"{_SKETCH_SCHEMA}, bits binary, shingles array<long>"
    sets = annotate(
        candidate_texts.select("text").distinct(),
        partial(_compute_fine_sketches, similarity),
        schema,
    )
    sets = materialize_with_row_keys(sets.drop("text"), "sets").withColumnRenamed(
        "row_key", "node"
    )

    members = assign_buckets(sets)
    nodes = sets.select("node", "digest").join(candidates, "digest")
    if count_links:
        nodes = nodes.withColumn("label", F.col("node"))
    else:
        with_pivots = nodes.join(
            find_pivot_links(members, sets, similarity), "node", "left"
        )
        nodes = with_pivots.withColumn("label", F.coalesce("other", "node")).drop(
            "other"
        )
    nodes = stored(nodes.drop("text_hash"), "nodes")
    labels = nodes.select("node", "label")
    pairs = find_candidate_pairs(members, labels, sets, similarity)
    links = verified(pairs, sets, similarity).filter("linked").drop("linked")
    if count_links:
        nodes = _with_link_counts(nodes, links)
    assignments = stored(_with_components(nodes, labels, links), "placed")
    rows = sketched.select("row_key", "doc_id", "text_hash", "size", "digest")
    return lookup(rows, assignments, "digest", spread_by="row_key")


def _find_candidate_sets(sketched: DataFrame) -> DataFrame:
    """Return the distinct sets with few enough unshared segments to have a near duplicate."""
    sketches = sketched.select("*", F.posexplode("sketches").alias("band", "sketch"))
    sketches = sketches.withColumn("holder", F.expr("2 * row_key + band"))
    unshared_counts = (
        sketches.select("holder", F.explode("sketch.keys").alias("key"))
        .groupBy("key")
        .agg(F.count("*").alias("holders"), F.max("holder").alias("holder"))
        .filter("holders = 1")
        .groupBy("holder")
        .count()
    )
    return (
        sketches.select(
            "holder", "band", "sketch.allowed", "digest", "doc_id", "text_hash"
        )
        .join(unshared_counts, "holder", "left")
        .filter("coalesce(count, 0) <= allowed")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("least_id"),
            F.min("text_hash").alias("text_hash"),
            F.expr("greatest(count_if(band = 0), 1) AS copies"),
        )
    )


def _with_link_counts(nodes: DataFrame, links: DataFrame) -> DataFrame:
    symmetric_links = links.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)"
    )
    copy_counts = nodes.selectExpr("node AS other", "copies")
    neighbors = lookup(symmetric_links, copy_counts, "other", spread_by="node").groupBy(
        "node"
    )
    with_counts = nodes.join(
        neighbors.agg(F.sum("copies").alias("n_links")), "node", "left"
    )
    return with_counts.withColumn(
        "n_links", F.expr("coalesce(n_links, 0) + copies - 1")
    )


def _with_components(
    nodes: DataFrame, labels: DataFrame, links: DataFrame
) -> DataFrame:
    """Add ``component`` and ``component_id`` from the connected component of each node's label.

    Nodes linked only to their pivot do not affect connectivity, so they are left out of the graph.
    """
    pivot_links = labels.filter("node != label")
    required_nodes = links.select(F.explode(F.array("node", "other"))).union(
        pivot_links.select("label")
    )
    required_pivot_links = pivot_links.join(
        required_nodes.toDF("node").distinct(), "node", "semi"
    )
    components = connected_components(
        links.union(required_pivot_links)
    ).withColumnRenamed("node", "label")
    assignments = lookup(nodes, components, "label", spread_by="node")
    assignments = stored(
        assignments.withColumn("component", F.coalesce("component", "label")),
        "components",
    )
    component_ids = assignments.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    return lookup(assignments, component_ids, "component", spread_by="node")


def _compute_coarse_sketches(similarity: Similarity, texts: pa.Array) -> pa.StructArray:
    sets = ShingleSets.of(texts, similarity)
    sketches = sets.segment_sketches(COARSE_SLACK)
    return as_structs(size=sets.sizes, digest=sets.digests(), sketches=sketches)


def _compute_fine_sketches(similarity: Similarity, texts: pa.Array) -> pa.StructArray:
    sets = ShingleSets.of(texts, similarity)
    return as_structs(
        size=sets.sizes,
        digest=sets.digests(),
        sketches=sets.segment_sketches(FINE_SLACK),
        bits=sets.bit_sketches(),
        shingles=as_lists(sets.hashes.view(np.int64), sets.bounds),
    )
