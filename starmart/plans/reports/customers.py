"""Customer analytics reports. Facts with an unknown customer or date are excluded.

A default customer, such as the walk-in, can heavily skew the facts. Each report first aggregates
a customer to one row per day or month, so window partitions are bounded by the calendar size.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.labels import age_in_years
from starmart.functions.money import percentage, ratio, sum_money, sum_totals
from starmart.model import CALENDAR, CUSTOMERS, PRODUCTS, TOTAL, TableSource
from starmart.operators.ordering import exact_quantiles
from starmart.plans.star import join_facts_to_dimensions
from starmart.sources.snapshots import open_snapshot
from starmart.workspace import materialize

# Maps each RFM score to its metric, signed so that higher is better.
RFM_METRICS = {
    "r_score": "-recency_days",
    "f_score": "purchase_days",
    "m_score": "receita_liquida",
}
RFM_LEVELS = 5


def filter_known_customers(totals: DataFrame, mart: TableSource) -> DataFrame:
    """Keep rows whose customer exists in the customer dimension.

    Uses an inner join because the optimizer would push a semi join below the aggregate.
    """
    return totals.join(mart.read(CUSTOMERS).select("sk_cliente"), "sk_cliente")


def customer_histories(mart: TableSource) -> DataFrame:
    """Compute ``recency_days``, ``purchase_days`` and ``receita_liquida`` per buying customer.

    Recency is measured from the latest purchase date across these customers.
    """
    totals = (
        join_facts_to_dimensions(mart, {CALENDAR: ["data"]})
        .groupBy("sk_cliente")
        .agg(
            F.expr("max(data) AS last_day"),
            F.expr("count(DISTINCT data) AS purchase_days"),
            sum_money("receita_liquida").alias("receita_liquida"),
        )
    )
    customers = materialize(filter_known_customers(totals, mart), "customer-histories")
    latest_day = customers.agg(F.max(F.unix_date("last_day"))).first()[0]
    recency = (F.lit(latest_day).cast("int") - F.unix_date("last_day")).alias(
        "recency_days"
    )
    return customers.select("sk_cliente", recency, "purchase_days", "receita_liquida")


def customer_rfm(spark: SparkSession, location: str) -> DataFrame:
    """Score recency, frequency and monetary value (RFM) from 1 to 5. Ties get equal scores.

    A score is one plus the number of exact quintile boundaries that the metric exceeds, so only
    twelve boundaries are needed and the customers themselves are never sorted.
    """
    customers = customer_histories(open_snapshot(spark, location))
    metrics = customers.selectExpr(
        *(f"CAST({m} AS {TOTAL}) AS {s}" for s, m in RFM_METRICS.items())
    )
    histogram = (
        metrics.unpivot([], None, "score", "merit").groupBy("score", "merit").count()
    )
    probabilities = {
        f"step{level}": Fraction(level, RFM_LEVELS) for level in range(1, RFM_LEVELS)
    }
    quintiles = exact_quantiles(histogram, ["score"], "merit", "count", probabilities)
    scores = dict.fromkeys(RFM_METRICS, F.lit(1))
    for score, *boundaries in quintiles.collect():
        for boundary in boundaries:
            scores[score] += (F.expr(RFM_METRICS[score]) > boundary).cast("int")
    return customers.withColumns(scores)


def customer_demographics(spark: SparkSession, location: str) -> DataFrame:
    """Report customers, net revenue and average ticket by gender and age decade at time of sale."""
    mart = open_snapshot(spark, location)
    decade = (F.floor(age_in_years("data_nascimento", "data") / 10) * 10).cast("int")
    return (
        join_facts_to_dimensions(mart, {CALENDAR: ["data"]})
        .groupBy("sk_cliente", "data")
        .agg(
            F.count("*").alias("fact_rows"), sum_money("receita_liquida").alias("spent")
        )
        .join(mart.read(CUSTOMERS), "sk_cliente")
        .groupBy("genero", decade.alias("age_decade"))
        .agg(
            F.expr("count(DISTINCT sk_cliente) AS clientes_unicos"),
            F.expr("sum(fact_rows) AS total_pedidos"),
            sum_totals("spent").alias("receita_liquida"),
        )
        .withColumn("ticket_medio", ratio("receita_liquida", "total_pedidos"))
    )


def cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    """Report monthly retention and net revenue for cohorts defined by first purchase month."""
    mart = open_snapshot(spark, location)
    facts = join_facts_to_dimensions(
        mart, {CALENDAR: ["trunc(data, 'month') AS month"]}
    )
    monthly_spend = facts.groupBy("sk_cliente", "month").agg(
        sum_money("receita_liquida").alias("spent")
    )
    first_month = F.min("month").over(Window.partitionBy("sk_cliente"))
    months_since = (
        "12 * (year(month) - year(cohort_month)) + month(month) - month(cohort_month)"
    )
    cohort_activity = (
        filter_known_customers(monthly_spend, mart)
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", F.expr(f"{months_since} AS months_since"))
        .agg(
            F.count("*").alias("active_customers"),
            sum_totals("spent").alias("receita_liquida"),
        )
    )
    # Every customer is active in their first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.withColumn("cohort_size", cohort_size).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        "receita_liquida",
        percentage("active_customers", "cohort_size").alias("retention_pct"),
    )


def repurchase_intervals(spark: SparkSession, location: str) -> DataFrame:
    """Compute the mean, median and 90th percentile of days between purchases in each category."""
    mart = open_snapshot(spark, location)
    facts = join_facts_to_dimensions(
        mart, {CALENDAR: ["data"], PRODUCTS: ["categoria"]}
    ).filter("qtd_vendida > 0")
    visits = filter_known_customers(
        facts.select("sk_cliente", "categoria", "data").distinct(), mart
    )
    visit_window = Window.partitionBy("sk_cliente", "categoria").orderBy("data")
    intervals = visits.select(
        "categoria",
        F.datediff("data", F.lag("data").over(visit_window)).alias("days"),
        F.row_number().over(visit_window).alias("visit"),
    )
    # Each repeat customer has exactly one second visit, so no distinct count is needed.
    histogram = (
        intervals.filter("visit > 1")
        .groupBy("categoria", "days")
        .agg(
            F.expr("count(*) AS intervals"), F.expr("count_if(visit = 2) AS customers")
        )
    )
    return exact_quantiles(
        histogram,
        ["categoria"],
        "days",
        "intervals",
        {"median_days": Fraction(1, 2), "p90_days": Fraction(9, 10)},
        block_bits=(),
        alongside=[
            F.expr("sum(customers) AS repeat_customers"),
            F.expr("sum(intervals) AS interval_count"),
            F.expr("sum(days * intervals) / sum(intervals) AS mean_days"),
        ],
    )
