"""Reports by store and geography. Facts with no matching store are excluded."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.money import percentage, ratio
from starmart.model import STORES
from starmart.operators.shaping import grain_label
from starmart.plans.date_range import open_date_range
from starmart.plans.star import (
    rollup_aggregates,
    totals_by_attributes,
    totals_per_member,
)


def state_performance(
    spark: SparkSession,
    location: str,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Return active stores, sales, net revenue and average ticket by state, highest revenue first."""
    mart = open_date_range(spark, location, since, until)
    state_totals_df = totals_by_attributes(mart, STORES, ["estado"], "receita_liquida")
    return state_totals_df.select(
        "estado",
        F.col("members").alias("total_lojas_ativas"),
        F.col("fact_rows").alias("total_pedidos"),
        "receita_liquida",
        ratio("receita_liquida", "fact_rows").alias("ticket_medio_pedido"),
    ).orderBy(F.desc("receita_liquida"), F.asc_nulls_last("estado"))


def store_return_rate(
    spark: SparkSession,
    location: str,
    size: int = 10,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """List the stores with the highest returns as a share of gross revenue.

    A store with returns but no gross revenue has a null rate and sorts first.
    """
    store_columns = ["nome_loja", "cidade", "estado"]
    measures = ["receita_bruta", "valor_devolvido"]
    return_rate = percentage("valor_devolvido", "receita_bruta").alias(
        "taxa_devolucao_pct"
    )
    return (
        totals_by_attributes(
            open_date_range(spark, location, since, until),
            STORES,
            store_columns,
            *measures,
        )
        .filter("valor_devolvido > 0")
        .select(*store_columns, *measures, return_rate)
        .orderBy(
            F.desc_nulls_first("taxa_devolucao_pct"),
            *map(F.asc_nulls_last, store_columns),
        )
        .limit(size)
    )


def geography_rollup(
    spark: SparkSession,
    location: str,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Roll up sales by city, state, country and overall, with each row's share of parent revenue."""
    levels = ["pais", "estado", "cidade"]
    grains = {0b000: "city", 0b001: "state", 0b011: "country", 0b111: "total"}
    store_totals_df = totals_per_member(
        open_date_range(spark, location, since, until), STORES, "receita_liquida"
    )
    rollup_df = store_totals_df.rollup(*levels).agg(
        grain_label(grains), *rollup_aggregates("receita_liquida")
    )
    parent_window = Window.partitionBy(
        "grain",
        F.expr("IF(grain IN ('city', 'state'), pais, NULL)"),
        F.expr("IF(grain = 'city', estado, NULL)"),
    )
    share_of_parent = F.when(
        F.col("grain") != "total", percentage("receita_liquida", "parent")
    )
    return rollup_df.withColumn(
        "parent", F.sum("receita_liquida").over(parent_window)
    ).select(
        "grain",
        *levels,
        F.col("members").alias("total_lojas_ativas"),
        F.col("fact_rows").alias("total_pedidos"),
        "receita_liquida",
        share_of_parent.alias("share_of_parent_pct"),
    )
