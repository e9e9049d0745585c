"""Materialization helpers, and key filters that avoid shuffling wide tables where possible."""

from collections.abc import Callable
from contextvars import copy_context

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.workspace import materialize, scratch_scope

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# At this limit, 64-bit keys take 32 MB raw and about 130 MB as a hash table.
MOST_BROADCAST_KEYS = 4_000_000


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` to the shared folder and clean up the resulting shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return materialize(rows, label)
    finally:
        conf.set(SHUFFLE_CLEANUP, previous_value)


def materialize_and_clean_up(build: Callable[[], DataFrame], label: str) -> DataFrame:
    """Materialize the result of ``build`` and delete the intermediate tables it created."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(stored, build(), label)


def materialize_with_row_keys(rows: DataFrame, label: str) -> DataFrame:
    """Add a unique ``row_key`` and materialize ``rows`` so later task retries cannot change it."""
    return stored(rows.withColumn("row_key", F.monotonically_increasing_id()), label)


def filter_by_keys(
    rows: DataFrame, key: Column, keys: DataFrame, how: str
) -> DataFrame:
    """Filter ``rows`` with a ``semi`` or ``anti`` join of ``key`` to a materialized numeric column.

    Uses a broadcast join for up to ``MOST_BROADCAST_KEYS`` keys. Larger key sets use a shuffle
    join, where Spark splits skewed partitions.
    """
    keys_df = keys.toDF("wanted")
    right_df = (
        F.broadcast(keys_df) if keys_df.count() <= MOST_BROADCAST_KEYS else keys_df
    )
    return rows.join(right_df, key == keys_df["wanted"], how)
