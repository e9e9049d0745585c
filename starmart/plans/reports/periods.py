"""Reports by month, quarter and year. Facts with no matching calendar date are excluded."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.money import growth, percentage, ratio, sum_money, sum_totals
from starmart.model import CALENDAR, PRODUCTS, STORES, TOTAL, VISIT_KEY, Table
from starmart.operators.shaping import grain_label, union_by_name
from starmart.operators.sizing import coalesce_for_sketching
from starmart.plans.date_range import open_date_range
from starmart.plans.star import (
    join_facts_to_dimensions,
    rollup_aggregates,
    totals_by_attributes,
    totals_per_member,
)
from starmart.sources.snapshots import Draft, open_snapshot
from starmart.workspace import new_output_path

MONTH_COLUMNS = ["ano", "mes"]

# Maps each ``period_totals`` report to its dimension and group label expression.
BREAKDOWNS = {
    "month": (CALENDAR, "date_format(data, 'yyyy-MM')"),
    "category": (PRODUCTS, "categoria"),
    "state": (STORES, "estado"),
}

CUSTOMER_SKETCHES = Table(
    "clientes_por_mes",
    {"ano": "int", "mes": "int", "total_pedidos": "bigint", "sketch": "binary"},
)
# 2^14 buckets: at most 16 kB per sketch, and a standard error of 0.8%.
SKETCH_BITS = 14


def monthly_financials(
    spark: SparkSession,
    location: str,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Return sales, returns, net revenue, profit and margin for each month, oldest first."""
    measures = (
        "qtd_vendida",
        "receita_bruta",
        "valor_devolvido",
        "receita_liquida",
        "lucro_bruto",
    )
    monthly_df = totals_by_attributes(
        open_date_range(spark, location, since, until),
        CALENDAR,
        MONTH_COLUMNS,
        *measures,
    )
    return monthly_df.select(
        *MONTH_COLUMNS,
        F.col("fact_rows").alias("total_pedidos"),
        F.col("qtd_vendida").alias("volume_pecas"),
        "receita_bruta",
        F.col("valor_devolvido").alias("total_devolucoes"),
        "receita_liquida",
        "lucro_bruto",
        percentage("lucro_bruto", "receita_liquida").alias("margem_lucro_pct"),
    ).orderBy(*MONTH_COLUMNS)


def period_totals(
    spark: SparkSession,
    location: str,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Return sales, net revenue and profit for a date range by month, by category and by state."""
    mart = open_date_range(spark, location, since or date.min, until)
    measures = ("receita_liquida", "lucro_bruto")
    return union_by_name(
        totals_per_member(mart, dimension, *measures)
        .groupBy(F.expr(f"{label_expr} AS label"))
        .agg(*rollup_aggregates(*measures))
        .selectExpr(
            f"'{report}' AS report", "label", "fact_rows AS total_pedidos", *measures
        )
        for report, (dimension, label_expr) in BREAKDOWNS.items()
    )


def monthly_sales_recent(
    spark: SparkSession,
    location: str,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Return transaction count, net revenue and profit for each month, newest first."""
    mart = open_date_range(spark, location, since, until)
    return (
        totals_by_attributes(
            mart, CALENDAR, MONTH_COLUMNS, "receita_liquida", "lucro_bruto"
        )
        .selectExpr(
            *MONTH_COLUMNS,
            "fact_rows AS num_transacoes",
            "receita_liquida AS receita_total",
            "lucro_bruto AS lucro_total",
        )
        .orderBy(MONTH_COLUMNS, ascending=False)
    )


def yearly_reconciliation(
    spark: SparkSession,
    location: str,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Return yearly control totals for reconciling the mart with its sources."""
    amount_columns = ("receita_bruta", "receita_liquida", "lucro_bruto")
    mart = open_date_range(spark, location, since, until)
    return (
        totals_by_attributes(
            mart, CALENDAR, ["ano"], "qtd_vendida", "qtd_devolvida", *amount_columns
        )
        .selectExpr(
            "ano",
            "fact_rows AS total_vendas",
            "qtd_vendida AS itens_vendidos",
            "qtd_devolvida AS itens_devolvidos",
            *amount_columns,
        )
        .orderBy("ano")
    )


def monthly_growth_ytd(
    spark: SparkSession,
    location: str,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Return monthly revenue with unique customers, growth, year-to-date revenue and margin.

    Growth is relative to the previous month with sales. Growth and YTD revenue reset each year.
    """
    facts_df = join_facts_to_dimensions(
        open_date_range(spark, location, since, until), {CALENDAR: MONTH_COLUMNS}
    )
    monthly_df = facts_df.groupBy(*MONTH_COLUMNS).agg(
        F.expr("count(*) AS total_pedidos"),
        F.expr("count(DISTINCT sk_cliente) AS clientes_unicos"),
        sum_money("receita_liquida").alias("receita_mes"),
        sum_money("lucro_bruto").alias("lucro_mes"),
    )
    year_window = Window.partitionBy("ano").orderBy("mes")
    return (
        monthly_df.withColumn(
            "receita_mes_anterior", F.lag("receita_mes").over(year_window)
        )
        .select(
            "*",
            growth("receita_mes", "receita_mes_anterior").alias("crescimento_mom_pct"),
            F.sum("receita_mes")
            .over(year_window)
            .cast(TOTAL)
            .alias("receita_acumulada_ano"),
            percentage("lucro_mes", "receita_mes").alias("margem_lucro_pct"),
        )
        .orderBy(*MONTH_COLUMNS)
    )


def monthly_visits(
    spark: SparkSession,
    location: str,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Return monthly visit counts with average line items and net revenue per visit.

    The other reports count line items because the exports have no order number. A visit (one
    customer in one store on one day) is the closest proxy for an order.
    """
    mart = open_date_range(spark, location, since, until)
    facts_df = join_facts_to_dimensions(mart, {CALENDAR: MONTH_COLUMNS}).dropna(
        subset=VISIT_KEY
    )
    monthly_df = facts_df.groupBy(*MONTH_COLUMNS).agg(
        F.count_distinct(*VISIT_KEY).alias("visits"),
        F.count("*").alias("fact_rows"),
        sum_money("receita_liquida").alias("receita_liquida"),
    )
    return monthly_df.select(
        "*",
        ratio("fact_rows", "visits").alias("lines_per_visit"),
        ratio("receita_liquida", "visits").alias("revenue_per_visit"),
    ).orderBy(*MONTH_COLUMNS)


def year_over_year_growth(spark: SparkSession, location: str) -> DataFrame:
    """Compare each category's monthly net revenue with the same month of the previous year."""
    mart = open_snapshot(spark, location)
    by_product_month = join_facts_to_dimensions(
        mart, {CALENDAR: MONTH_COLUMNS}
    ).groupBy("sk_produto", *MONTH_COLUMNS)
    monthly_df = (
        by_product_month.agg(sum_money("receita_liquida").alias("receita_mes"))
        .join(mart.read(PRODUCTS), "sk_produto")
        .groupBy("categoria", *MONTH_COLUMNS)
        .agg(sum_totals("receita_mes").alias("receita_mes"))
    )
    prior_year_window = (
        Window.partitionBy("categoria", "mes").orderBy("ano").rangeBetween(-1, -1)
    )
    yoy_df = monthly_df.withColumn(
        "receita_ano_anterior", F.max("receita_mes").over(prior_year_window)
    )
    return yoy_df.withColumn(
        "crescimento_pct", growth("receita_mes", "receita_ano_anterior")
    )


def calendar_rollup(
    spark: SparkSession,
    location: str,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Return sales, exact unique customers, revenue and profit at every calendar grain."""
    levels = ["ano", "semestre", "trimestre", "mes"]
    grains = {
        0b0: "month",
        0b1: "quarter",
        0b11: "semester",
        0b111: "year",
        0b1111: "total",
    }
    sum_exprs = [
        sum_totals(name).alias(name) for name in ("receita_liquida", "lucro_bruto")
    ]
    # Pre-aggregate by customer and month, because the rollup replicates its input for each grain.
    facts_df = join_facts_to_dimensions(
        open_date_range(spark, location, since, until), {CALENDAR: levels}
    )
    customer_monthly_df = facts_df.groupBy(*levels, "sk_cliente").agg(
        F.count("*").alias("n"), *sum_exprs
    )
    rollup_df = customer_monthly_df.rollup(*levels).agg(
        grain_label(grains),
        F.expr("sum(n) AS total_pedidos"),
        F.expr("count(DISTINCT sk_cliente) AS clientes_unicos"),
        *sum_exprs,
    )
    return rollup_df.selectExpr("grain", "* EXCEPT (grain)")


def weekday_seasonality(
    spark: SparkSession,
    location: str,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Return revenue per trading day by month and weekday, indexed to the overall daily average."""
    mart = open_date_range(spark, location, since, until)
    month_weekday_df = (
        totals_per_member(mart, CALENDAR, "receita_liquida", how="left")
        .groupBy("mes", "nome_dia_semana")
        .agg(*rollup_aggregates("receita_liquida"))
        .selectExpr(
            "mes",
            "nome_dia_semana",
            "members AS trading_days",
            "zeroifnull(receita_liquida) AS receita_liquida",
        )
    )
    # The unpartitioned window is safe: it covers at most 12 months x 7 weekdays.
    overall_avg_expr = (
        "double(sum(receita_liquida) OVER ()) / sum(trading_days) OVER ()"
    )
    return month_weekday_df.select(
        "*",
        ratio("receita_liquida", "trading_days").alias("revenue_per_day"),
        F.expr(
            f"try_divide(double(receita_liquida) / trading_days, {overall_avg_expr}) AS season_index"
        ),
    )


def approx_unique_customers(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Estimate unique customers per month, per year and overall, with about 1% error.

    Writes one HyperLogLog sketch per month to ``target`` and derives all estimates from them.
    """
    facts_df = coalesce_for_sketching(
        join_facts_to_dimensions(
            open_snapshot(spark, location), {CALENDAR: MONTH_COLUMNS}
        )
    )
    sketches_df = facts_df.groupBy(*MONTH_COLUMNS).agg(
        F.count("*").alias("total_pedidos"),
        F.hll_sketch_agg("sk_cliente", SKETCH_BITS).alias("sketch"),
    )
    draft = Draft(
        open_snapshot(spark, target or new_output_path(spark, "customer-sketches"))
    )
    draft.replace(CUSTOMER_SKETCHES, sketches_df)
    return unique_customers_from(draft.publish().read(CUSTOMER_SKETCHES))


def unique_customers_from(sketches_df: DataFrame) -> DataFrame:
    """Merge stored monthly sketches into estimates per month, per year and overall."""
    rollup_df = sketches_df.rollup(*MONTH_COLUMNS).agg(
        grain_label({0b00: "month", 0b01: "year", 0b11: "total"}),
        F.sum("total_pedidos").alias("total_pedidos"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("clientes_unicos"),
    )
    return rollup_df.selectExpr("grain", "* EXCEPT (grain)")
