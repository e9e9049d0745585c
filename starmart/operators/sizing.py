"""Broadcast and partitioning decisions based on Spark's table size estimates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Below this many bytes on disk, processing on a single core is faster than shuffling.
TINY_BYTES = 500_000
# Sorting this many numeric rows takes under 100 MB.
SORTED_ROWS_PER_TASK = 600_000


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate: file size for stored tables, inflated after a join."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether ``rows`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimated_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return spark._jconf.numShufflePartitions()


def estimate_sort_partitions(spark: SparkSession, row_count: int) -> int:
    """Return the session's shuffle partition count, increased if needed to sort in memory."""
    return max(get_shuffle_partitions(spark), row_count // SORTED_ROWS_PER_TASK)


def coalesce_for_sketching(rows: DataFrame) -> DataFrame:
    """Coalesce input splits to limit the number of sketches that one task has to merge."""
    spark = rows.sparkSession
    return rows.coalesce(
        max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    )


def repartition_small_input(rows: DataFrame, position_col: str) -> DataFrame:
    """Repartition a small input to parallelize expensive parsing; leave a large one unchanged.

    Spark does not split files below a few megabytes, which can hold a million compressed records.
    """
    spark = rows.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    max_repartition_bytes = num_cores * spark._jconf.filesOpenCostInBytes() // 3
    if (
        rows.isStreaming
        or not TINY_BYTES < estimated_bytes(rows) < max_repartition_bytes
    ):
        return rows
    return rows.repartition(num_cores, F.shiftright(position_col, 8))
