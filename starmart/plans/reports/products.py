"""Reports by product, category and brand. Facts with no matching product are excluded."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.money import percentage, ratio, sum_money
from starmart.model import CALENDAR, FACTS, PRODUCTS, STORES, TOTAL
from starmart.operators.ordering import add_running_totals, top_per_group
from starmart.operators.shaping import grain_label
from starmart.operators.sizing import coalesce_for_sketching
from starmart.plans.date_range import open_date_range
from starmart.plans.star import (
    join_facts_to_dimensions,
    rollup_aggregates,
    totals_by_attributes,
    totals_per_member,
)
from starmart.sources.snapshots import open_snapshot
from starmart.workspace import materialize

# A product is in class A or B if higher-ranked products total less than this percentage of revenue.
ABC_THRESHOLDS = {"A": 80, "B": 95}

TICKET_PERCENTILES = [25, 50, 75, 90, 99]
# The relative rank error of an approximate percentile is at most 1 / TICKET_ACCURACY.
TICKET_ACCURACY = 1000


def top_products(
    spark: SparkSession,
    location: str,
    size: int = 10,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Return the top products by net revenue, with units sold and profit."""
    measures = ("qtd_vendida", "receita_liquida", "lucro_bruto")
    return (
        totals_per_member(
            open_date_range(spark, location, since, until), PRODUCTS, *measures
        )
        .orderBy(F.desc("receita_liquida"), "id_produto", "sk_produto")
        .selectExpr(
            "id_produto AS codigo_produto",
            "nome_produto",
            "categoria",
            "qtd_vendida AS quantidade_total",
            "receita_liquida AS receita_total",
            "lucro_bruto AS lucro_total",
        )
        .limit(size)
    )


def top_products_net_qty(
    spark: SparkSession,
    location: str,
    size: int = 10,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Return the top products by net revenue, with units sold net of returns."""
    mart = open_date_range(spark, location, since, until)
    return (
        totals_per_member(mart, PRODUCTS, "qtd_liquida", "receita_liquida")
        .orderBy(F.desc("receita_liquida"), "sk_produto")
        .selectExpr(
            "nome_produto",
            "categoria",
            "qtd_liquida AS qtd_total",
            "receita_liquida AS receita_total",
        )
        .limit(size)
    )


def category_margin(
    spark: SparkSession,
    location: str,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Return net revenue, cost, profit and margin for each category, highest revenue first."""
    measures = ("receita_liquida", "custo_total", "lucro_bruto")
    mart = open_date_range(spark, location, since, until)
    category_totals_df = totals_by_attributes(mart, PRODUCTS, ["categoria"], *measures)
    return category_totals_df.select(
        "categoria",
        F.col("fact_rows").alias("total_vendas"),
        *measures,
        percentage("lucro_bruto", "receita_liquida").alias("margem_pct"),
    ).orderBy(F.desc("receita_liquida"), F.asc_nulls_last("categoria"))


def product_abc_curve(spark: SparkSession, location: str) -> DataFrame:
    """Return the revenue rank, cumulative revenue share and ABC class of each product sold.

    Shares count positive revenue only. Products without it get class C and a null share.
    """
    product_totals_df = totals_per_member(
        open_snapshot(spark, location), PRODUCTS, "receita_liquida"
    )
    ranked_df = add_running_totals(
        product_totals_df.selectExpr(
            "sk_produto", "id_produto", "receita_liquida AS receita_total"
        ),
        [F.desc("receita_total"), "id_produto", "sk_produto"],
        {"revenue_rank": F.lit(1), "cumulative": F.expr("greatest(receita_total, 0)")},
    )
    has_revenue = F.expr("receita_total > 0")
    preceding_revenue_x100 = F.expr("100 * (cumulative - receita_total)")
    class_exprs = (
        F.when(
            has_revenue
            & (preceding_revenue_x100 < threshold * F.col("cumulative_end")),
            abc_class,
        )
        for abc_class, threshold in ABC_THRESHOLDS.items()
    )
    return ranked_df.select(
        "id_produto",
        "receita_total",
        "revenue_rank",
        F.when(has_revenue, percentage("cumulative", "cumulative_end")).alias(
            "cumulative_pct"
        ),
        F.coalesce(*class_exprs, F.lit("C")).alias("abc_class"),
    )


def top_products_per_state(
    spark: SparkSession, location: str, size: int = 10
) -> DataFrame:
    """Return the top products by net revenue for each state and year."""
    mart = open_snapshot(spark, location)
    totals_df = (
        join_facts_to_dimensions(mart, {CALENDAR: ["ano"], STORES: ["estado"]})
        .groupBy("estado", "ano", "sk_produto")
        .agg(
            F.sum("qtd_liquida").alias("qtd_total"),
            sum_money("receita_liquida").alias("receita_total"),
        )
        .join(mart.read(PRODUCTS), "sk_produto")
    )
    sort_order = [F.desc("receita_total"), "id_produto", "sk_produto"]
    return top_per_group(
        totals_df, ["estado", "ano"], sort_order, size, "revenue_rank"
    ).select(
        "estado",
        "ano",
        "revenue_rank",
        "id_produto",
        "nome_produto",
        "qtd_total",
        "receita_total",
    )


def product_rolling_sales(spark: SparkSession, location: str) -> DataFrame:
    """Return daily sales per product, with rolling net revenue over 7 and 28 calendar days."""
    mart = open_snapshot(spark, location)
    daily_df = (
        join_facts_to_dimensions(mart, {CALENDAR: ["data"]})
        .groupBy("sk_produto", "data")
        .agg(*(F.sum(name).alias(name) for name in ("qtd_liquida", "receita_liquida")))
        .join(mart.read(PRODUCTS).select("sk_produto"), "sk_produto")
    )
    # Aggregation leaves one row per product and day, so best sellers cannot skew the window.
    product_window = Window.partitionBy("sk_produto").orderBy("day_number")

    def sum_revenue_until(days_ago: int) -> Column:
        frame = product_window.rangeBetween(Window.unboundedPreceding, -days_ago)
        return F.zeroifnull(F.sum("receita_liquida").over(frame))

    # Subtracting running sums costs the same for any window size, unlike a sliding sum.
    rolling_exprs = {
        f"revenue_{days}d": (sum_revenue_until(0) - sum_revenue_until(days)).cast(TOTAL)
        for days in (7, 28)
    }
    with_day_number_df = daily_df.withColumn("day_number", F.unix_date("data"))
    return with_day_number_df.withColumns(rolling_exprs).drop("day_number")


def returns_by_category_and_brand(spark: SparkSession, location: str) -> DataFrame:
    """Compute units, amounts and return rates by category, by brand, by both and overall."""
    measures = ("qtd_vendida", "qtd_devolvida", "receita_bruta", "valor_devolvido")
    grains = {0b00: "category_brand", 0b01: "category", 0b10: "brand", 0b11: "total"}
    product_totals_df = totals_per_member(
        open_snapshot(spark, location), PRODUCTS, *measures
    )
    return (
        product_totals_df.cube("categoria", "marca")
        .agg(grain_label(grains), *rollup_aggregates(*measures))
        .select(
            "grain",
            "categoria",
            "marca",
            F.col("qtd_vendida").alias("itens_vendidos"),
            F.col("qtd_devolvida").alias("itens_devolvidos"),
            "receita_bruta",
            "valor_devolvido",
            percentage("valor_devolvido", "receita_bruta").alias("taxa_devolucao_pct"),
        )
    )


def discount_from_list_price(spark: SparkSession, location: str) -> DataFrame:
    """Return each product's total discount from list price and its number of below-cost sales."""
    mart = open_snapshot(spark, location)
    product_sales_df = (
        mart.read(FACTS)
        .filter("qtd_vendida > 0 AND preco_unitario > 0")
        .groupBy("sk_produto")
        .agg(
            F.expr("count(*) AS fact_rows"),
            F.expr("sum(qtd_vendida) AS units"),
            F.expr("sum(qtd_vendida * preco_unitario) AS paid"),
            F.expr("count_if(preco_unitario < custo_unitario) AS below_cost_rows"),
        )
    )
    with_list_price_df = product_sales_df.join(
        mart.read(PRODUCTS).filter("preco_unitario > 0"), "sk_produto"
    )
    list_value = F.expr("units * preco_unitario")
    discount = list_value - F.col("paid")
    return with_list_price_df.select(
        "id_produto",
        "fact_rows",
        list_value.cast(TOTAL).alias("list_value"),
        discount.cast(TOTAL).alias("discount_value"),
        percentage(discount, list_value).alias("discount_pct"),
        "below_cost_rows",
    )


def revenue_bridge(spark: SparkSession, location: str) -> DataFrame:
    """Decompose each category's year-over-year change in net revenue into additive effects.

    For products with net sales in both years, ``volume_effect`` is the change in units at the prior
    year's price, and ``price_effect`` is the remainder. Other products make up ``range_effect``.
    A category with sales in only one of the two years counts as 0 in the other, so each year's
    effects sum to the change in total revenue. The first year has no baseline and is excluded.
    """
    mart = open_snapshot(spark, location)
    product_yearly_df = (
        join_facts_to_dimensions(mart, {CALENDAR: ["ano"]})
        .groupBy("sk_produto", "ano")
        .agg(
            F.sum("qtd_liquida").alias("units"),
            sum_money("receita_liquida").alias("revenue"),
        )
    )
    # Emit each year's totals twice: as its current values and as the next year's baseline.
    stack_expr = """stack(2, ano, units, revenue, NULL, NULL, ano + 1, NULL, NULL, units, revenue)
                    AS (ano, units, revenue, old_units, old_revenue)"""
    measures = ("units", "revenue", "old_units", "old_revenue")
    yoy_df = (
        product_yearly_df.selectExpr("sk_produto", stack_expr)
        .groupBy("sk_produto", "ano")
        .agg(*(F.max(name).alias(name) for name in measures))
        .join(mart.read(PRODUCTS), "sk_produto")
    )
    sold_in_both_years = F.expr("coalesce(units > 0 AND old_units > 0, false)")
    revenue_change = F.zeroifnull("revenue") - F.zeroifnull("old_revenue")
    volume_effect = ratio(F.expr("old_revenue * (units - old_units)"), "old_units")
    components = {
        "previous_revenue": F.col("old_revenue"),
        "volume_effect": F.when(sold_in_both_years, volume_effect).otherwise(0),
        "price_effect": F.when(
            sold_in_both_years, revenue_change - volume_effect
        ).otherwise(0),
        "range_effect": F.when(sold_in_both_years, 0).otherwise(revenue_change),
        "receita_liquida": F.col("revenue"),
    }
    sum_exprs = (
        F.zeroifnull(F.sum(expr)).cast(TOTAL).alias(name)
        for name, expr in components.items()
    )
    yearly_df = materialize(
        yoy_df.groupBy("categoria", "ano").agg(*sum_exprs), "category-years"
    )
    first_year, year_after_last = map(
        F.lit, yearly_df.agg(F.min("ano"), F.max("ano")).first()
    )
    return yearly_df.filter(
        (F.col("ano") > first_year) & (F.col("ano") < year_after_last)
    )


def approx_ticket_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate quartiles and upper percentiles of net revenue per line item for each category."""
    facts_df = coalesce_for_sketching(
        join_facts_to_dimensions(
            open_snapshot(spark, location), {PRODUCTS: ["categoria"]}
        )
    )
    probabilities = [percentile / 100 for percentile in TICKET_PERCENTILES]
    quantiles_df = facts_df.groupBy("categoria").agg(
        F.count("*").alias("fact_rows"),
        F.lit(TICKET_PERCENTILES).alias("pct"),
        F.percentile_approx("receita_liquida", probabilities, TICKET_ACCURACY).alias(
            "ticket"
        ),
    )
    exploded_df = quantiles_df.select(
        "categoria", "fact_rows", F.inline(F.arrays_zip("pct", "ticket"))
    )
    return exploded_df.select("categoria", "pct", "fact_rows", "ticket")
