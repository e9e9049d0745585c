"""Single-pass detection of frequent values (heavy hitters) using fixed-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each sketch tracks this many values, which keeps every estimate within 0.03% of the row count.
TRACKED_VALUES = 10_000
MIN_SHARE = 0.001
# Merge sketches in two stages so that no task has to read one from every input split.
MERGE_GROUPS = 64


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return the non-null values whose estimated share of rows is at least ``min_share``.

    The columns must have the same type. Returns ``column_name``, ``value``, ``estimated_rows`` and
    the exact ``total_rows``, with at most ``2 / min_share`` rows per column.
    """
    if min_share < MIN_SHARE:
        raise ValueError(
            f"Shares below {MIN_SHARE} are lost in the error of the sketch"
        )
    unpivoted = df.unpivot([], list(columns), "column_name", "value")
    partial_sketches = unpivoted.groupBy(
        "column_name", F.spark_partition_id() % MERGE_GROUPS
    ).agg(
        F.expr(f"approx_top_k_accumulate(value, {TRACKED_VALUES}) AS sketch"),
        F.expr("count(*) AS total_rows"),
    )
    merged_sketches = partial_sketches.groupBy("column_name").agg(
        F.expr(f"approx_top_k_combine(sketch, {TRACKED_VALUES}) AS sketch"),
        F.expr("sum(total_rows) AS total_rows"),
    )
    top_k_sql = f"approx_top_k_estimate(sketch, {int(2 / min_share)})"
    return merged_sketches.selectExpr(
        "column_name", f"inline({top_k_sql}) AS (value, estimated_rows)", "total_rows"
    ).filter(
        F.isnotnull("value")
        & (F.col("estimated_rows") >= F.col("total_rows") * min_share)
    )
