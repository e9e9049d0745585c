"""DataFrame reshaping helpers shared across jobs."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import cast_or_fail
from starmart.model import Table


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def prevent_filter_pushdown(df: DataFrame) -> DataFrame:
    """Return the same rows behind an optimizer barrier that blocks filter pushdown.

    The optimizer pushes a filter below a projection by copying the projected expressions into it,
    and joins add such filters of their own. For text parsing that doubles the work.
    """
    return df.selectExpr("inline(array(struct(*)))")


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select and cast columns to match the schema of ``table``, failing on overflow.

    A missing column is filled with its default, or null if it has none.
    """
    source_types = dict(df.dtypes)

    def conform_column(column: str, sql_type: str) -> Column | str:
        if column not in source_types:
            return F.lit(table.defaults.get(column)).cast(sql_type).alias(column)
        return (
            column
            if source_types[column] == sql_type
            else cast_or_fail(column, sql_type)
        )

    return df.select(
        [conform_column(column, sql_type) for column, sql_type in table.types.items()]
    )


def counts_as_rows(
    df: DataFrame,
    label_columns: Sequence[str],
    output_col: str,
    aggregates: Mapping[tuple[str, ...], str],
) -> DataFrame:
    """Evaluate SQL aggregates in one pass and return each as a labeled row, with null as 0."""
    stack_args = ", ".join(
        f"{', '.join(map(repr, labels))}, bigint(coalesce({aggregate}, 0))"
        for labels, aggregate in aggregates.items()
    )
    return df.selectExpr(
        f"stack({len(aggregates)}, {stack_args}) AS ({', '.join(label_columns)}, {output_col})"
    )


def grain_label(names_by_id: Mapping[int, str]) -> Column:
    """Map each row's ``grouping_id`` in a rollup or cube to the name of its grain."""
    grouping_id = F.grouping_id()
    return F.coalesce(
        *(F.when(grouping_id == bitmask, name) for bitmask, name in names_by_id.items())
    ).alias("grain")


def fingerprint(df: DataFrame) -> str:
    """Return a short content checksum that is independent of row order and file layout."""
    # The null flags distinguish ("a", null) from (null, "a"), which would otherwise collide.
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns)).cast("decimal(20,0)")
    row_count, hash_sum = df.agg(F.count("*"), F.sum(row_hash)).first()
    return f"{row_count}-{int(hash_sum or 0) % 2**64:016x}"
