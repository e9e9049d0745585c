"""Order-dependent operators that avoid sorting a whole table or a skewed group in a single task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.workspace import materialize

# A block holds 2^14 positions, a parent block holds 2^25 blocks, and 2^25 parents cover 64 bits.
BLOCK_BITS = (14, 25)
MAX_BLOCK_BITS = 22


def first_per_key(df: DataFrame, key: Sequence[str], position_col: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``position_col``, which must be unique.

    Uses an aggregate so that heavily duplicated keys are reduced before the shuffle.
    """
    value_columns = [
        column for column in df.columns if column not in (*key, position_col)
    ]
    return df.groupBy(*key).agg(
        F.min(position_col).alias(position_col),
        *(F.min_by(column, position_col).alias(column) for column in value_columns),
    )


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in the column ``rank``.

    For limits of up to 1,000, Spark applies the limit within each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank, row_number).filter(F.col(rank) <= limit)


def add_prefix_sum(
    df: DataFrame,
    position_col: str,
    weight: str,
    *,
    by: Sequence[str] = (),
    block_bits: Sequence[int] = BLOCK_BITS,
) -> DataFrame:
    """Add each group's exclusive prefix sum of ``weight`` (``before``) and its total (``overall``).

    ``position_col`` must be numeric and unique within each ``by`` group. Rows are summed within
    blocks of nearby positions, then the block totals are summed recursively. The block size
    therefore bounds every window partition, regardless of skew. Group keys may be null only with
    ``block_bits=()``, which suits positions from a small range, such as days.
    """
    if not block_bits:
        group_total = F.sum(F.expr(weight)).over(Window.partitionBy(*by))
        return df.withColumns(
            {"before": _sum_before(weight, by, position_col), "overall": group_total}
        )
    block_col = f"_block{len(block_bits)}"
    with_block = df.withColumn(
        block_col, F.expr(f"shiftright(bigint({position_col}), {block_bits[0]})")
    )
    block_totals = with_block.groupBy(*by, block_col).agg(
        F.expr(f"sum({weight}) AS _weight")
    )
    offsets = add_prefix_sum(
        block_totals, block_col, "_weight", by=by, block_bits=block_bits[1:]
    )
    return (
        with_block.withColumn(
            "_within", _sum_before(weight, [*by, block_col], position_col)
        )
        .join(offsets.drop("_weight"), [*by, block_col], "left")
        .selectExpr(*df.columns, "before + _within AS before", "overall")
    )


def number_rows(
    df: DataFrame, position_col: str, output_col: str, after: Column | int = 0
) -> DataFrame:
    """Number rows consecutively from ``after + 1``, ordered by the unique ``position_col``."""
    with_prefix_sum = add_prefix_sum(df, position_col, "1L")
    return with_prefix_sum.select(
        *df.columns, (F.col("before") + after + 1).alias(output_col)
    )


def block_id(position_col: str, block_size: int) -> Column:
    """Return an ID grouping about ``block_size`` adjacent positions, capped at about 4 million."""
    return F.shiftright(
        position_col,
        min(max(block_size.bit_length() - 1, BLOCK_BITS[0]), MAX_BLOCK_BITS),
    )


def rank_in_block(position_col: str, *partition_by: Column | str) -> Column:
    """Return the 1-based row number within each ``block`` and ``partition_by`` group."""
    return F.row_number().over(
        Window.partitionBy("block", *partition_by).orderBy(position_col)
    )


def number_in_blocks(
    df: DataFrame,
    position_col: str,
    block_sizes: DataFrame,
    output_col: str,
    *,
    rank: str | None = None,
) -> DataFrame:
    """Number rows from 1 in one pass, given the ``size`` of each ``block`` in ``block_sizes``.

    If ``rank`` names a precomputed ``rank_in_block`` column, the rows are not sorted again.
    """
    offsets = add_prefix_sum(block_sizes, "block", "size", block_bits=BLOCK_BITS[1:])
    # Spark needs the actual size of the offsets to broadcast them before it shuffles the rows.
    offsets = materialize(offsets.select("block", "before"), "block-offsets")
    local_rank = F.col(rank) if rank else rank_in_block(position_col)
    with_offsets = df.withColumn(output_col, local_rank).join(offsets, "block", "left")
    return with_offsets.select(
        *df.columns, (F.col("before") + F.col(output_col)).alias(output_col)
    )


def exact_quantiles(
    histogram: DataFrame,
    by: Sequence[str],
    value_col: str,
    count_col: str,
    fractions: Mapping[str, Fraction],
    *,
    block_bits: Sequence[int] = BLOCK_BITS,
    alongside: Sequence[Column] = (),
) -> DataFrame:
    """Compute exact quantiles: the value at rank ``ceil(fraction * n)`` in each group of n values.

    ``histogram`` has one row per group and distinct ``value_col``, with its frequency in
    ``count_col``. Pass additional aggregates over the histogram in ``alongside``.
    """
    quantiles = (
        F.expr(
            f"""min({value_col}) FILTER (WHERE (before + {count_col}) * {fraction.denominator}
                                              >= overall * {fraction.numerator}) AS {name}"""
        )
        for name, fraction in fractions.items()
    )
    cumulative = add_prefix_sum(
        histogram, value_col, count_col, by=by, block_bits=block_bits
    )
    return cumulative.groupBy(*by).agg(*alongside, *quantiles)


def add_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], weights: Mapping[str, Column]
) -> DataFrame:
    """Add each weight's running sum over a unique ``order_by``, and its total as ``<name>_end``.

    The input is range-partitioned and materialized, because the range boundaries come from a
    sample and must not change between the two steps that use them.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    range_totals = partitioned.groupBy("_range").agg(
        *(F.sum(w).alias(n) for n, w in weights.items())
    )
    # These global windows process only one row per shuffle partition.
    offsets = range_totals.select(
        "_range",
        *(_sum_before(name, (), "_range").alias(f"_{name}") for name in weights),
        *(F.expr(f"sum({name}) OVER () AS {name}_end") for name in weights),
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(offsets, "_range").select(
        *df.columns,
        *(
            (F.col(f"_{n}") + F.sum(w).over(running_window)).alias(n)
            for n, w in weights.items()
        ),
        *(f"{name}_end" for name in weights),
    )


def _sum_before(weight: str, group_by: Sequence[str], position_col: str) -> Column:
    partition_clause = f"PARTITION BY {', '.join(group_by)}" if group_by else ""
    window_sql = f"{partition_clause} ORDER BY {position_col} ROWS UNBOUNDED PRECEDING"
    return F.expr(f"sum({weight}) OVER ({window_sql}) - {weight}")
