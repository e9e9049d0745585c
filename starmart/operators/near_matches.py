"""Fuzzy matching of strings at edit distance 1, using grouping instead of pairwise comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.sizing import get_shuffle_partitions


def find_one_edit_links(
    df: DataFrame, id_col: str, text_col: str, *, within: Sequence[str]
) -> DataFrame:
    """Return edges ``(node, other)`` connecting rows in a group whose strings are one edit apart.

    Strings must be distinct within each ``within`` group. Each is split into a prefix and a suffix,
    either by deleting one code point or by splitting between two. Two strings are one edit apart
    if and only if they share a split, so all rows sharing one are linked to their smallest node ID.
    This preserves connectivity with work linear in the row count, and the alphabet size bounds how
    many strings can share a split.
    """
    candidates = _filter_by_shared_half(df, id_col, text_col, within)
    splits = candidates.repartition(
        get_shuffle_partitions(df.sparkSession), id_col
    ).selectExpr(
        *within,
        id_col,
        text_col,
        f"explode(sequence(0, 2 * length({text_col}))) AS step",
    )
    # Even steps split between code points and odd steps delete one. Hashing bounds the key size.
    variant_sql = f"concat(left({text_col}, int(step DIV 2)), substr({text_col}, int((step + 1) DIV 2) + 1))"
    signatures = splits.selectExpr(
        *within, f"{id_col} AS node", "step DIV 2 AS gap", f"md5({variant_sql}) AS cut"
    )
    min_node = F.min("node").over(Window.partitionBy(*within, "gap", "cut"))
    return signatures.select("node", min_node.alias("other")).filter("node != other")


def _filter_by_shared_half(
    df: DataFrame, id_col: str, text_col: str, within: Sequence[str]
) -> DataFrame:
    """Filter out rows that cannot have a match, which is usually nearly all of them.

    One edit leaves either the first or the last half of the shorter string intact. A string may be
    the shorter or the longer of a pair, which gives four blocking keys per row.
    """
    half_hashes = [
        f"xxhash64({', '.join(within)}, {length}, '{side}', {side}({text_col}, int({length} DIV 2)))"
        for length in (f"length({text_col})", f"(length({text_col}) - 1)")
        for side in ("left", "right")
    ]
    unique_halves = (
        df.selectExpr(id_col, f"explode(array({', '.join(half_hashes)})) AS half")
        .groupBy("half")
        .agg(F.min(id_col).alias(id_col), F.count("*").alias("holders"))
        .filter("holders = 1")
    )
    unmatched = (
        unique_halves.groupBy(id_col).count().filter(F.col("count") == len(half_hashes))
    )
    return df.join(unmatched, id_col, "anti")
