"""Exact item co-occurrence counts for market baskets, including very large ones.

A catch-all customer can put the whole catalogue in one basket, producing too many pairs for any
cluster. Pairs are therefore enumerated only for *narrow* baskets of bounded size, which is linear in
the number of lines. ``wide_baskets`` adds exact counts for *wide* baskets without enumerating them.

An ``anchor`` is an item or an itemset; ``shared`` counts the baskets containing both it and ``item``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starmart.operators.lookup import lookup
from starmart.operators.shaping import union_by_name
from starmart.operators.sizing import fits_broadcast
from starmart.operators.wide_baskets import (
    add_hits,
    top_pairs_per_anchor,
    count_candidate_pairs,
    find_extension_hits,
    with_chunks,
    prune_infrequent_pairs,
)
from starmart.workspace import materialize

MAX_NARROW_BASKET_LINES = 256


class Baskets:
    """Baskets built from ``lines``, which has the ``key`` columns, an ``item`` and a unique ``line``.

    ``count`` is the number of baskets. A basket is wide if it has more than ``ordinary_lines`` lines.
    """

    def __init__(
        self,
        lines: DataFrame,
        key: Sequence[str],
        ordinary_lines: int = MAX_NARROW_BASKET_LINES,
    ):
        self._key = tuple(key)
        self._lines = lines
        sizes_df = lines.groupBy(*key).agg(F.expr("count(*) AS width"))
        is_wide = F.col("width") > ordinary_lines
        metrics = Observation()
        sizes_df = sizes_df.observe(
            metrics, F.count("*").alias("all"), F.count_if(is_wide).alias("wide")
        )
        wide_df = sizes_df.filter(is_wide).withColumn(
            "basket", F.monotonically_increasing_id()
        )
        wide_df = materialize(wide_df, "wide-baskets")
        self.count = metrics.get["all"]
        self._wide = (
            materialize(with_chunks(wide_df), "chunks") if metrics.get["wide"] else None
        )

    def top_companions(self, top_n: int, min_support: int) -> DataFrame:
        """Return the ``top_n`` items per ``anchor`` by ``shared`` count; ties go to the smaller item.

        Includes their ``rank`` and each side's support count, ``anchor_baskets`` and ``item_baskets``.
        """
        narrow_df, wide_df = self._contents(min_support)
        anchors = _explode_items(narrow_df).withColumnRenamed("item", "anchor")
        counts = _count_pairs(_explode_items(anchors))
        anchors = anchors.selectExpr("anchor", "1 AS baskets")
        if wide_df is None:
            symmetric_pairs_sql = (
                "stack(2, anchor, item, item, anchor) AS (anchor, item)"
            )
            pairs = counts.selectExpr(symmetric_pairs_sql, "shared")
        else:
            pairs = materialize(
                prune_infrequent_pairs(counts, anchors, wide_df, min_support), "pairs"
            )
            resolved_pairs = pairs.filter("settled").drop("settled")
            candidate_pairs = pairs.filter("NOT settled").drop("settled")
            pairs = union_by_name(
                [
                    resolved_pairs,
                    count_candidate_pairs(candidate_pairs, wide_df, top_n, min_support),
                ]
            )
            anchors = union_by_name(
                [
                    anchors,
                    wide_df.selectExpr("item AS anchor", "bit_count(bits) AS baskets"),
                ]
            )
        item_support = materialize(
            anchors.groupBy("anchor").sum("baskets"), "item-baskets"
        )
        top_pairs = top_pairs_per_anchor(
            pairs.filter(F.col("shared") >= min_support), top_n
        )
        top_pairs = top_pairs.join(
            item_support.toDF("anchor", "anchor_baskets"), "anchor"
        )
        if not fits_broadcast(item_support):
            # Materialize so that the lookup's hot key detection does not recompute every pair count.
            top_pairs = materialize(top_pairs, "best-pairs")
        return lookup(
            top_pairs,
            item_support.toDF("item", "item_baskets"),
            "item",
            spread_by="anchor",
        )

    def frequent_sets(self, min_support: int, max_size: int) -> DataFrame:
        """Return all sorted itemsets of 2 to ``max_size`` ``items`` in at least ``min_support`` baskets.

        As in Apriori, only frequent itemsets are extended, one item at a time.
        """
        narrow_df, wide_df = self._contents(min_support)
        narrow_itemsets = _to_singleton_itemsets(_explode_items(narrow_df))
        wide_itemsets = None if wide_df is None else _to_singleton_itemsets(wide_df)
        levels = []
        for _ in range(max_size - 1):
            candidates = _explode_items(narrow_itemsets)
            counts = _count_pairs(candidates)
            if wide_df is not None:
                hits = find_extension_hits(counts, wide_itemsets, wide_df, min_support)
                counts = add_hits(counts, hits)
            frequent_df = materialize(
                counts.filter(F.col("shared") >= min_support), "frequent-sets"
            )
            levels.append(_extend_itemsets(frequent_df))
            narrow_itemsets = _extend_itemsets(
                _filter_by_pairs(candidates, frequent_df, "basket")
            )
            if wide_df is not None:
                wide_itemsets = _extend_itemsets(
                    _filter_by_pairs(hits, frequent_df, "chunk")
                )
        return union_by_name(levels).withColumnRenamed("anchor", "items")

    def _contents(self, min_lines: int) -> tuple[DataFrame, DataFrame | None]:
        """Return narrow baskets as sorted arrays and wide ones as bitmasks, excluding rare items."""
        lines = _drop_rare_items(self._lines, min_lines)
        wide_df = None
        if self._wide is not None:
            lines = lookup(lines, self._wide, self._key, spread_by="line")
            grouped = lines.filter("chunk IS NOT NULL").groupBy("chunk", "item")
            wide_df = materialize(
                grouped.agg(F.bit_or("bits").alias("bits")), "wide-items"
            )
            lines = lines.filter("chunk IS NULL")
        narrow_df = lines.groupBy(*self._key).agg(
            F.expr("min(line) AS basket"),
            F.expr("sort_array(collect_set(item)) AS items"),
        )
        return materialize(narrow_df.drop(*self._key), "ordinary-baskets"), wide_df


def _drop_rare_items(lines: DataFrame, min_lines: int) -> DataFrame:
    """Anti join rare items or semi join common ones, whichever are fewer, to help avoid a shuffle."""
    items = lines.groupBy("item").agg((F.count("*") < min_lines).alias("rare"))
    is_rare, metrics = F.col("rare"), Observation()
    items = items.observe(
        metrics, F.count_if(is_rare).alias("rare"), F.count_if(~is_rare).alias("common")
    )
    items = materialize(items, "items")
    predicate, join_type = (
        (is_rare, "anti")
        if metrics.get["rare"] < metrics.get["common"]
        else (~is_rare, "semi")
    )
    lookup_df = materialize(items.filter(predicate).select("item"), "listed-items")
    return lookup(
        lines.filter("item IS NOT NULL"),
        lookup_df,
        "item",
        spread_by="line",
        how=join_type,
    )


def _explode_items(baskets: DataFrame) -> DataFrame:
    """Explode the sorted ``items`` to one row per ``item``, leaving only later items in the array."""
    exploded_df = baskets.selectExpr("*", "posexplode(items) AS (at, item)")
    return exploded_df.withColumn(
        "items", F.expr("slice(items, at + 2, size(items))")
    ).drop("at")


def _count_pairs(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy("anchor", "item").agg(F.count("*").alias("shared"))


def _filter_by_pairs(
    occurrences: DataFrame, pairs: DataFrame, salt_col: str
) -> DataFrame:
    return lookup(
        occurrences, pairs, ("anchor", "item"), spread_by=salt_col, how="semi"
    )


def _to_singleton_itemsets(occurrences: DataFrame) -> DataFrame:
    return occurrences.withColumn("anchor", F.array("item")).drop("item")


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    return itemsets.withColumn("anchor", F.expr("array_append(anchor, item)")).drop(
        "item"
    )
