"""Support counts for baskets too wide to enumerate, added to the counts from regular baskets.

Wide baskets of similar width are grouped into chunks of 64. An item or itemset has one row per
``chunk`` with a bitmap of its baskets in ``bits``, so one AND counts a pair in 64 baskets at once.

Wide baskets are mostly used to verify existing candidates. They generate new ones only where an
upper bound shows that these could still qualify, so the pruning is lossless (prefix filtering;
Bayardo et al., "Scaling Up All Pairs Similarity Search", 2007).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.lookup import lookup, lookup_each
from starmart.operators.ordering import top_per_group, add_prefix_sum
from starmart.operators.shaping import union_by_name
from starmart.operators.sizing import get_shuffle_partitions
from starmart.workspace import materialize

# Support needed to meet the anchor's threshold: one more if the pair would lose the tie-break.
REQUIRED_SUPPORT_SQL = "(bar + IF(item > bar_item, 1, 0))"
# The co-occurrence search fans out rows, so it uses more tasks than other steps.
SEARCH_TASKS_PER_PARTITION = 8
# The high bits of a chunk ID hold its baskets' width class, floor(log2(width)).
CLASS_SHIFT = 48


def with_chunks(baskets: DataFrame) -> DataFrame:
    """Replace each unique ``basket`` ID and its ``width`` with a ``chunk`` ID and ``bits`` mask."""
    with_width_class = baskets.withColumn("class", F.floor(F.log2("width")))
    return add_prefix_sum(with_width_class, "basket", "1L", by=["class"]).selectExpr(
        "* EXCEPT (basket, width, class, before, overall)",
        f"shiftleft(class, {CLASS_SHIFT}) + before DIV 64 AS chunk",
        "shiftleft(1L, int(before % 64)) AS bits",
    )


def top_pairs_per_anchor(counts: DataFrame, top_k: int) -> DataFrame:
    return top_per_group(counts, ["anchor"], [F.desc("shared"), "item"], top_k, "rank")


def add_hits(counts: DataFrame, hits: DataFrame) -> DataFrame:
    """Increase each pair's support by the number of set ``bits`` in its ``hits`` rows."""
    combined = union_by_name(
        [counts, hits.selectExpr("anchor", "item", "bit_count(bits) AS shared")]
    )
    return combined.groupBy("anchor", "item").agg(F.sum("shared").alias("shared"))


def find_extension_hits(
    counts: DataFrame,
    anchor_bitmaps: DataFrame,
    item_bitmaps: DataFrame,
    min_support: int,
) -> DataFrame:
    """Return wide-basket bitmaps for the potentially frequent extensions of each anchor itemset.

    An extension adds one item greater than any in the anchor. ``counts`` holds support from regular
    baskets, and ``anchor_bitmaps`` holds each anchor's wide baskets.
    """
    anchor_bitmaps = materialize(anchor_bitmaps, "wide-anchors")
    anchor_support = anchor_bitmaps.groupBy("anchor").agg(
        F.expr("sum(bit_count(bits)) AS reach")
    )
    regular_candidates = lookup(
        counts, anchor_support, "anchor", spread_by="item", how="inner"
    )
    regular_candidates = regular_candidates.filter(
        F.col("shared") + F.col("reach") >= min_support
    )
    with_thresholds = anchor_bitmaps.selectExpr(
        "*", f"{min_support} AS bar", "bigint(NULL) AS bar_item"
    )
    cooccurrences = _find_cooccurrences(
        with_thresholds, item_bitmaps, "item > array_max(anchor)"
    )
    candidates = materialize(
        union_by_name([regular_candidates, cooccurrences])
        .select("anchor", "item")
        .distinct(),
        "candidates",
    )
    return materialize(
        _count_wide_basket_support(candidates, anchor_bitmaps, item_bitmaps),
        "wide-hits",
    )


def prune_infrequent_pairs(
    counts: DataFrame,
    basket_anchors: DataFrame,
    item_bitmaps: DataFrame,
    min_support: int,
) -> DataFrame:
    """Return both directions of each pair that meets ``min_support`` or may share a wide basket.

    Most pairs co-occur only once. Two items share no wide basket if their ``bits``, ORed across all
    chunks, do not overlap. Counts for an anchor that is in no wide basket are final and flagged as
    ``settled``. ``basket_anchors`` is used only to detect hot keys.
    """
    merged_bitmaps = materialize(
        item_bitmaps.groupBy("item").agg(F.expr("bit_or(bits) AS bits")), "wide-bits"
    )
    with_bitmaps = lookup_each(
        counts,
        {
            side: merged_bitmaps.toDF(side, f"{side}_bits")
            for side in ("anchor", "item")
        },
        spread_by=("anchor", "item"),
        probe=lambda: basket_anchors.selectExpr("anchor", "anchor AS item"),
    )
    is_frequent = f"shared >= {min_support}"
    both_directions = (
        "stack(2, anchor, item, anchor_bits IS NULL, item, anchor, item_bits IS NULL)"
    )
    # The first filter is implied by the second, but Spark can apply it between the two joins.
    return (
        with_bitmaps.filter(f"{is_frequent} OR anchor_bits IS NOT NULL")
        .filter(f"{is_frequent} OR (anchor_bits & item_bits) != 0")
        .selectExpr(f"{both_directions} AS (anchor, item, settled)", "shared")
    )


def count_candidate_pairs(
    counts: DataFrame, item_bitmaps: DataFrame, top_k: int, min_support: int
) -> DataFrame:
    """Compute total support for every item pair that could rank in its anchor's ``top_k``.

    A few likely pairs are counted first to set a support threshold per anchor. After that, only
    pairs whose upper bound reaches the threshold are counted.
    """
    checksums_sql = ", ".join(
        f"bit_xor(xxhash64({seed}, chunk, bits))" for seed in range(2)
    )
    item_stats = item_bitmaps.groupBy("item").agg(
        F.expr("sum(bit_count(bits)) AS item_reach"),
        F.expr(f"struct({checksums_sql}) AS basket_set"),
    )
    item_stats = materialize(item_stats, "wide-reach")
    thresholds = materialize(
        _compute_support_thresholds(
            counts, item_bitmaps, item_stats, top_k, min_support
        ),
        "bars",
    )

    regular_candidates = lookup(counts, thresholds, "anchor", spread_by="item")
    regular_candidates = lookup(
        regular_candidates, item_stats.drop("basket_set"), "item", spread_by="anchor"
    )
    upper_bound = "shared + least(anchor_reach, coalesce(item_reach, 0))"
    regular_candidates = regular_candidates.filter(
        f"anchor_reach IS NULL OR {upper_bound} >= {REQUIRED_SUPPORT_SQL}"
    )
    return _total_pair_counts(
        union_by_name(
            [
                regular_candidates,
                _find_wide_only_pairs(item_bitmaps, item_stats, thresholds, top_k),
            ]
        ),
        item_bitmaps,
    )


def _find_wide_only_pairs(
    item_bitmaps: DataFrame, item_stats: DataFrame, thresholds: DataFrame, top_k: int
) -> DataFrame:
    """Find pairs that could rank in their anchor's ``top_k`` on wide-basket support alone.

    The search results tighten the threshold within the anchor's task, before pairs are shuffled.
    """
    # Among items with identical sets of wide baskets, only the lowest IDs can win a tie-break.
    representatives = top_per_group(
        item_stats, ["basket_set"], ["item"], top_k + 1, "rank"
    )
    candidate_items = item_bitmaps.join(representatives, "item").select(
        *item_bitmaps.columns, "item_reach"
    )
    anchor_bitmaps = item_bitmaps.withColumnRenamed("item", "anchor").join(
        thresholds, "anchor"
    )
    can_qualify = (
        f"item != anchor AND least(anchor_reach, item_reach) >= {REQUIRED_SUPPORT_SQL}"
    )
    cooccurrences = _find_cooccurrences(
        anchor_bitmaps, materialize(candidate_items, "partners"), can_qualify
    )
    rank_window = Window.partitionBy("anchor").orderBy(F.desc("found"), "item")
    updated_thresholds = {
        "bar": F.nth_value("found", top_k).over(rank_window),
        "bar_item": F.nth_value("item", top_k).over(rank_window),
    }
    return cooccurrences.withColumns(updated_thresholds).filter(
        f"bar IS NULL OR at_most >= {REQUIRED_SUPPORT_SQL}"
    )


def _compute_support_thresholds(
    counts: DataFrame,
    item_bitmaps: DataFrame,
    item_stats: DataFrame,
    top_k: int,
    min_support: int,
) -> DataFrame:
    """Compute the pair support threshold ``bar`` for each anchor that is in a wide basket.

    The threshold is seeded from the top pairs in regular baskets, pairs with the most frequent
    items in wide baskets, and pairs with the lowest item IDs, which win tie-breaks.
    """
    frequent_items = item_stats.filter(F.col("item_reach") >= min_support)
    sort_orders = (F.desc("item_reach"), F.asc("item"))
    seed_items = {
        row.item
        for order in sort_orders
        for row in frequent_items.orderBy(order).take(top_k + 1)
    }
    anchors = item_stats.selectExpr("item AS anchor", "item_reach AS anchor_reach")
    seed_pairs = anchors.withColumn(
        "item", F.explode(F.lit(list(seed_items)).cast("array<bigint>"))
    )
    seed_counts = _total_pair_counts(
        union_by_name([top_pairs_per_anchor(counts, top_k), seed_pairs]), item_bitmaps
    )
    kth_pairs = top_pairs_per_anchor(seed_counts, top_k).filter(
        f"rank = {top_k} AND shared >= {min_support}"
    )
    return anchors.join(kth_pairs, "anchor", "left").selectExpr(
        "anchor",
        "anchor_reach",
        f"coalesce(shared, {min_support}) AS bar",
        "item AS bar_item",
    )


def _select_search_chunks(anchor_bitmaps: DataFrame) -> DataFrame:
    """Select the chunks to search for each anchor that can reach its threshold ``bar``.

    A qualifying pair is still found if fewer than ``bar`` baskets are ``skipped``. Skipping loosens
    the pair's upper bound, so it applies only to baskets much wider than the anchor's narrowest.
    """
    anchor_window = Window.partitionBy("anchor")
    basket_count = F.bit_count("bits")
    width_class = F.shiftright("chunk", CLASS_SHIFT)
    can_skip = F.sum(basket_count).over(anchor_window.orderBy(F.desc("chunk"))) < F.col(
        "bar"
    )
    return (
        anchor_bitmaps.withColumn(
            "skip",
            can_skip & (width_class > F.min(width_class).over(anchor_window) + 1),
        )
        .withColumn("reach", F.sum(basket_count).over(anchor_window))
        .withColumn(
            "skipped",
            F.sum(basket_count * F.col("skip").cast("int")).over(anchor_window),
        )
        .filter("reach >= bar AND NOT skip")
    )


def _find_cooccurrences(
    anchor_bitmaps: DataFrame, item_bitmaps: DataFrame, condition: str
) -> DataFrame:
    """Find pairs that may qualify, with observed support ``found`` and upper bound ``at_most``."""
    num_tasks = SEARCH_TASKS_PER_PARTITION * get_shuffle_partitions(
        anchor_bitmaps.sparkSession
    )
    search_chunks = materialize(
        _select_search_chunks(anchor_bitmaps), "searched"
    ).repartition(num_tasks, "anchor")
    item_lookup = item_bitmaps.withColumnRenamed("bits", "theirs")
    return (
        lookup(search_chunks, item_lookup, "chunk", spread_by="anchor", how="inner")
        .filter(f"(bits & theirs) != 0 AND {condition}")
        .groupBy("anchor", "item")
        .agg(
            F.expr("sum(bit_count(bits & theirs)) AS found"),
            F.expr("sum(bit_count(bits & theirs)) + max(skipped) AS at_most"),
            F.expr(f"max({REQUIRED_SUPPORT_SQL}) AS needed"),
        )
        .filter("at_most >= needed")
    )


def _count_wide_basket_support(
    candidates: DataFrame, anchor_bitmaps: DataFrame, item_bitmaps: DataFrame
) -> DataFrame:
    """Intersect the anchor and item bitmaps per chunk for each of the distinct ``candidates``."""
    pairs = candidates.select("anchor", "item")
    item_lookup = item_bitmaps.withColumnRenamed("bits", "theirs")
    pair_chunks = lookup(pairs, anchor_bitmaps, "anchor", spread_by="item", how="inner")
    joined = lookup(
        pair_chunks, item_lookup, ("chunk", "item"), spread_by="anchor", how="inner"
    )
    return joined.selectExpr("anchor", "item", "chunk", "bits & theirs AS bits").filter(
        "bits != 0"
    )


def _total_pair_counts(candidates: DataFrame, item_bitmaps: DataFrame) -> DataFrame:
    """Sum each candidate pair's regular-basket support, if any, and its wide-basket support."""
    counts = candidates.groupBy("anchor", "item").agg(
        F.expr("coalesce(max(shared), 0) AS shared")
    )
    counts = materialize(counts.filter("anchor != item"), "candidates")
    return add_hits(
        counts,
        _count_wide_basket_support(
            counts, item_bitmaps.withColumnRenamed("item", "anchor"), item_bitmaps
        ),
    )
