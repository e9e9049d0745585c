"""Star schema helpers for joining the fact table to its dimensions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import sum_money, sum_totals
from starmart.model import DIMENSIONS, FACTS, MONEY, Table, TableSource
from starmart.operators.lookup import lookup_each
from starmart.operators.merge import unseen
from starmart.operators.sizing import fits_broadcast
from starmart.workspace import materialize

# The SQL expressions, usually just column names, to select from each dimension.
type Attributes = Mapping[Table, Sequence[str]]


def join_facts_to_dimensions(mart: TableSource, attributes: Attributes) -> DataFrame:
    """Inner join the fact table to the given dimensions, adding the requested attributes."""
    lookups = {
        t.key: mart.read(t).selectExpr(t.key, *columns)
        for t, columns in attributes.items()
    }
    return lookup_each(mart.read(FACTS), lookups, spread_by=FACTS.key, how="inner")


def facts_with_flags(mart: TableSource, attributes: Attributes) -> DataFrame:
    """Left join the fact table to all four dimensions, adding match flags for ``missing_flag``."""
    lookups = {
        t.key: mart.read(t).selectExpr(
            t.key, *attributes.get(t, ()), f"true AS in_{t.name}"
        )
        for t in DIMENSIONS
    }
    return lookup_each(mart.read(FACTS), lookups, spread_by=FACTS.key)


def facts_with_orphan_flags(mart: TableSource) -> DataFrame:
    """Add the match flags of ``facts_with_flags``, without attributes or a fact table shuffle.

    If a dimension is too large to broadcast, the distinct fact keys are anti-joined to it to find
    orphan keys. Those are few in any usable mart, so the facts are joined to them instead.
    """
    facts_df = mart.read(FACTS)
    lookups = {}
    inverted_flags = {}
    for table in DIMENSIONS:
        keys_df = mart.read(table).select(table.key)
        flag_column = f"in_{table.name}"
        if not fits_broadcast(keys_df):
            keys_df = materialize(
                unseen(facts_df.select(table.key).distinct(), keys_df, table.key),
                "lost",
            )
            inverted_flags[flag_column] = F.when(
                F.isnull(flag_column) & F.isnotnull(table.key), True
            )
        lookups[table.key] = keys_df.withColumn(flag_column, F.lit(True))
    return lookup_each(facts_df, lookups, spread_by=FACTS.key).withColumns(
        inverted_flags
    )


def missing_flag(dimension: Table) -> str:
    """Return a SQL predicate for ``facts_with_flags`` rows that have no match in ``dimension``."""
    return f"(in_{dimension.name} IS NULL)"


def totals_per_member(
    mart: TableSource, dimension: Table, *measures: str, how: str = "inner"
) -> DataFrame:
    """Return each dimension row that has facts, with its ``fact_rows`` count and summed measures.

    Aggregating before the join leaves one row per key, so a hot key cannot cause skew. With
    ``how="left"``, rows without facts are kept with null totals.
    """
    sum_exprs = ((sum_money if _is_money(m) else F.sum)(m).alias(m) for m in measures)
    totals_df = (
        mart.read(FACTS)
        .groupBy(dimension.key)
        .agg(F.expr("count(*) AS fact_rows"), *sum_exprs)
    )
    return mart.read(dimension).join(totals_df, dimension.key, how)


def totals_by_attributes(
    mart: TableSource, dimension: Table, group_by: Sequence[str], *measures: str
) -> DataFrame:
    """Group by dimension attributes, returning ``members`` with facts, ``fact_rows`` and sums."""
    return (
        totals_per_member(mart, dimension, *measures)
        .groupBy(*group_by)
        .agg(*rollup_aggregates(*measures))
    )


def rollup_aggregates(*measures: str) -> list[Column]:
    """Return the aggregate expressions that roll ``totals_per_member`` up to a coarser grain."""
    sum_exprs = ((sum_totals if _is_money(m) else F.sum)(m).alias(m) for m in measures)
    return [
        F.expr("count(*) AS members"),
        F.expr("sum(fact_rows) AS fact_rows"),
        *sum_exprs,
    ]


def _is_money(measure: str) -> bool:
    return FACTS.types[measure] == MONEY
