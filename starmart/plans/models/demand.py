"""Demand forecasting, seasonal store baselines and price elasticity."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.model import CALENDAR, FACTS, PRODUCTS, STORES
from starmart.operators.balancing import fit_margins
from starmart.operators.seasonality import compute_correction_factors
from starmart.operators.shaping import union_by_name
from starmart.plans.star import join_facts_to_dimensions
from starmart.sources.snapshots import open_snapshot
from starmart.workspace import materialize


def demand_forecast(
    spark: SparkSession, location: str, horizon_days: int = 28
) -> DataFrame:
    """Return daily forecast and actual units per category for the calendar's last ``horizon_days``.

    The model is trained on the earlier days. Each forecast is the category's mean demand for that
    weekday, times a correction factor for seasonality and the current chain-wide demand level. The
    correction is applied only to the extent that backtests on the training period support it. It is
    fitted on one value per calendar day, regardless of sales volume.
    """
    mart = open_snapshot(spark, location)
    calendar = mart.read(CALENDAR).selectExpr(
        "sort_array(collect_set(unix_date(data)))"
    )
    days = np.array(calendar.first()[0], int)
    cutoff = int(max(days, default=0)) - horizon_days
    train_days = days[days <= cutoff]
    forecast_days = days[days > cutoff]
    sales = join_facts_to_dimensions(
        mart, {CALENDAR: ["unix_date(data) AS day"], PRODUCTS: ["categoria"]}
    )
    demand = sales.groupBy("categoria", "day").agg(F.sum("qtd_vendida").alias("units"))
    demand = materialize(demand, "daily-demand")
    train_df = demand.filter(F.col("day") <= cutoff)

    factors = compute_correction_factors(
        train_days,
        _weighted_daily_demand(train_df, train_days),
        forecast_days,
        horizon_days,
    )
    daily_factors = F.arrays_zip(
        F.lit(forecast_days.tolist()).cast("array<int>").alias("day"),
        F.lit(factors.tolist()).cast("array<double>").alias("factor"),
    )
    weekday = F.expr("pmod(day, 7)")
    weekday_totals = F.array(
        *(F.sum(F.when(weekday == i, F.col("units"))) for i in range(7))
    )
    weekday_counts = F.lit(np.bincount(train_days % 7, minlength=7).tolist())
    forecasts = (
        union_by_name([mart.read(PRODUCTS).select("categoria"), train_df])
        .groupBy("categoria")
        .agg(weekday_totals.alias("totals"))
        .select("*", F.inline(daily_factors))
        .withColumn(
            "mean", F.try_divide(F.col("totals")[weekday], weekday_counts[weekday])
        )
    )
    return (
        union_by_name([forecasts, demand.filter(F.col("day") > cutoff)])
        .groupBy("categoria", F.date_from_unix_date("day").alias("data"))
        .agg(
            F.expr("coalesce(sum(units), 0) AS actual_units"),
            F.expr("greatest(max(mean * factor), 0) AS forecast_units"),
        )
    )


def store_season_baseline(spark: SparkSession, location: str) -> DataFrame:
    """Compare each store's monthly order count with a baseline from store size and seasonality.

    A month without sales is treated as missing data, since the store may have been closed. Simple
    averages would then overrate stores that open only in high season.
    """
    facts = join_facts_to_dimensions(
        open_snapshot(spark, location), {CALENDAR: ["ano", "mes"], STORES: []}
    )
    monthly_orders = facts.groupBy("sk_loja", "ano", "mes").agg(
        F.count("*").alias("total_pedidos")
    )
    store_months = monthly_orders.withColumn("month", F.expr("ano * 100L + mes"))
    fitted = fit_margins(
        store_months, "sk_loja", "month", "total_pedidos", "expected_pedidos"
    )
    return fitted.drop("month").selectExpr(
        "*", "total_pedidos / expected_pedidos AS performance"
    )


def price_elasticity(spark: SparkSession, location: str) -> DataFrame:
    """Estimate elasticity per category: the percent change in units per sale for a 1% price rise.

    Uses a log-log regression with product fixed effects, so that expensive products that sell in
    single units are not mistaken for a price effect.
    """
    mart = open_snapshot(spark, location)
    regression_args = "ln(qtd_vendida), ln(preco_unitario)"
    product_stats = (
        mart.read(FACTS)
        .filter("qtd_vendida > 0 AND preco_unitario > 0")
        .groupBy("sk_produto")
        .agg(
            F.expr("count(*) AS fact_rows"),
            F.expr("min(preco_unitario) < max(preco_unitario) AS price_varies"),
            F.expr(f"regr_sxy({regression_args}) AS covariation"),
            F.expr(f"regr_sxx({regression_args}) AS variation"),
        )
    )
    return (
        product_stats.filter("price_varies")
        .join(mart.read(PRODUCTS), "sk_produto")
        .groupBy("categoria")
        .agg(
            F.expr("sum(fact_rows) AS fact_rows"),
            F.expr("count(*) AS product_count"),
            F.expr("try_divide(sum(covariation), sum(variation)) AS elasticity"),
        )
    )


def _weighted_daily_demand(train_df: DataFrame, days: np.ndarray) -> np.ndarray:
    """Return daily demand, weighting categories by volume as a squared-error loss would."""
    weight_sql = (
        "CAST(greatest(sum(units) OVER (PARTITION BY categoria), 0) AS decimal(19,0))"
    )
    weighted = (
        train_df.selectExpr("day", f"{weight_sql} * units AS demand")
        .groupBy("day")
        .sum("demand")
    )
    demand_by_day = dict(weighted.collect())
    return np.array([demand_by_day.get(day, 0) for day in days], float).clip(min=0)
