"""Row-level listings of the mart's tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.model import (
    CALENDAR,
    CUSTOMERS,
    FACTS,
    MART_TABLES,
    MEMBER_TABLES,
    TableSource,
)
from starmart.operators.shaping import union_by_name
from starmart.plans.star import join_facts_to_dimensions, totals_per_member
from starmart.sources.snapshots import open_snapshot


def browse_fact(spark: SparkSession, location: str, size: int = 10) -> DataFrame:
    """Return the first ``size`` facts with their keys and main measures, to preview a load."""
    facts = open_snapshot(spark, location).read(FACTS)
    detail_cols = (
        "preco_unitario",
        "custo_unitario",
        "receita_bruta",
        "valor_devolvido",
    )
    return facts.drop(*detail_cols).orderBy(FACTS.key).limit(size)


def browse_table(
    spark: SparkSession, location: str, table_name: str = CUSTOMERS.name
) -> DataFrame:
    """Return a full mart table in key order, which for the calendar is date order."""
    table = {table.name: table for table in MART_TABLES}[table_name]
    return open_snapshot(spark, location).read(table).orderBy(table.key)


def stored_key_scan(spark: SparkSession, location: str) -> DataFrame:
    """List every customer, product and store ID with its surrogate key, for downstream systems."""
    return _union_dimension_members(open_snapshot(spark, location)).drop("dimension")


def dormant_members(
    spark: SparkSession, location: str, idle_days: int = 365
) -> DataFrame:
    """List customers, products and stores with no sales within ``idle_days`` of the latest sale."""
    mart = open_snapshot(spark, location)
    join_keys = ["dimension", "surrogate_key"]
    last_sales = (
        join_facts_to_dimensions(mart, {CALENDAR: ["data"]})
        .select(
            F.posexplode(F.array(*(t.key for t in MEMBER_TABLES))).alias(*join_keys),
            "data",
        )
        .groupBy(*join_keys)
        .agg(F.max("data").alias("last_sale"))
    )
    latest_sale_date = totals_per_member(mart, CALENDAR).select(F.max("data")).scalar()
    return (
        _union_dimension_members(mart)
        .join(last_sales, join_keys, "left")
        .withColumn("idle_days", F.datediff(latest_sale_date, "last_sale"))
        .filter(F.isnull("last_sale") | (F.col("idle_days") > idle_days))
        .select(
            "dimension_name", "surrogate_key", "natural_id", "last_sale", "idle_days"
        )
    )


def _union_dimension_members(mart: TableSource) -> DataFrame:
    return union_by_name(
        mart.read(table).selectExpr(
            f"{index} AS dimension",
            f"'{table.name}' AS dimension_name",
            f"{table.key} AS surrogate_key",
            f"{table.natural_key} AS natural_id",
        )
        for index, table in enumerate(MEMBER_TABLES)
    )
