"""Audits that detect well-formed but probably incorrect rows in the mart."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.cells import WHITESPACE
from starmart.functions.labels import NOT_INFORMED
from starmart.functions.money import cents_sql
from starmart.model import CALENDAR, CUSTOMERS, FACTS, MONEY, PRODUCTS, STORES, TOTAL
from starmart.operators.components import connected_components
from starmart.operators.lookup import lookup
from starmart.operators.near_matches import find_one_edit_links
from starmart.operators.ordering import exact_quantiles, top_per_group
from starmart.plans.star import join_facts_to_dimensions, totals_per_member
from starmart.sources.snapshots import open_snapshot
from starmart.workspace import materialize

# Maps each stored measure to its formula and its rounding tolerance in cents.
MEASURE_FORMULAS = {
    "qtd_liquida": ("{qtd_vendida} - {qtd_devolvida}", "0"),
    "receita_bruta": (
        "{qtd_vendida} * {preco_unitario}",
        "(1 + abs({qtd_vendida})) / 2",
    ),
    "valor_devolvido": (
        "{qtd_devolvida} * {preco_unitario}",
        "(1 + abs({qtd_devolvida})) / 2",
    ),
    "receita_liquida": ("{receita_bruta} - {valor_devolvido}", "1"),
    "custo_total": ("{qtd_liquida} * {custo_unitario}", "(1 + abs({qtd_liquida})) / 2"),
    "lucro_bruto": ("{receita_liquida} - {custo_total}", "1"),
}


def check_measure_formulas(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per fact and measure that is null or does not match its formula.

    All facts are compared in integer cents. Slower decimal arithmetic runs only on failing rows.
    """
    exact_exprs = {
        name: name if t == MONEY else f"bigint({name})"
        for name, t in FACTS.types.items()
    }
    cents_exprs = exact_exprs | {
        name: cents_sql(name) for name, t in FACTS.types.items() if t == MONEY
    }
    mismatch_exprs = {
        name: f"coalesce(abs({cents_exprs[name]} - ({formula})) > {tolerance}, true)".format_map(
            cents_exprs
        )
        for name, (formula, tolerance) in MEASURE_FORMULAS.items()
    }
    comparisons = ", ".join(
        f"""struct('{name}' AS measure, {mismatch_exprs[name]} AS wrong,
                   CAST({name} AS {TOTAL}) AS stored_value,
                   CAST({formula.format_map(exact_exprs)} AS {TOTAL}) AS expected_value)"""
        for name, (formula, _) in MEASURE_FORMULAS.items()
    )
    invalid_facts = (
        open_snapshot(spark, location)
        .read(FACTS)
        .filter(" OR ".join(mismatch_exprs.values()))
    )
    results = invalid_facts.selectExpr(FACTS.key, f"inline(array({comparisons}))")
    return results.filter("wrong").drop("wrong")


def duplicate_fact_rows(spark: SparkSession, location: str) -> DataFrame:
    """Find groups of facts that differ only by key, with the excess revenue from the duplicates.

    A duplicate load is indistinguishable from a genuine repeat purchase, so nothing is deleted.
    """
    facts = open_snapshot(spark, location).read(FACTS)
    groups = facts.groupBy(*FACTS.columns[1:]).agg(
        F.min(FACTS.key).alias("first_sk_venda"),
        F.max(FACTS.key).alias("last_sk_venda"),
        F.count("*").alias("copies"),
    )
    return groups.filter("copies > 1").selectExpr(
        "first_sk_venda",
        "last_sk_venda",
        "copies",
        "sk_tempo",
        f"CAST(receita_liquida * (copies - 1) AS {TOTAL}) AS excess_revenue",
    )


def store_sales_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Find trading-day gaps between a store's sales, which suggest missing files or closures."""
    mart = open_snapshot(spark, location)
    calendar = mart.read(CALENDAR).select("sk_tempo", "data")
    # In both windows, a partition holds at most one row per calendar day.
    date_window = Window.orderBy("data")
    store_window = Window.partitionBy("sk_loja").orderBy("number")
    days = calendar.select("data").distinct()
    trading_days = days.select(
        "data",
        F.row_number().over(date_window).alias("number"),
        F.lag("data").over(date_window).alias("day_before"),
        F.lead("data").over(date_window).alias("day_after"),
    )
    active_days = (
        mart.read(FACTS)
        .select("sk_loja", "sk_tempo")
        .distinct()
        .join(mart.read(STORES).select("sk_loja"), "sk_loja")
        .join(calendar.join(trading_days, "data"), "sk_tempo")
    )
    return active_days.select(
        "sk_loja",
        F.lag("day_after").over(store_window).alias("gap_start"),
        F.col("day_before").alias("gap_end"),
        (F.col("number") - F.lag("number").over(store_window) - 1)
        .cast("long")
        .alias("trading_days"),
    ).filter("trading_days > 0")


def price_outliers(spark: SparkSession, location: str, factor: int = 3) -> DataFrame:
    """Find sales priced more than ``factor`` times above or below the product's exact median."""
    facts = open_snapshot(spark, location).read(FACTS).filter("sk_produto IS NOT NULL")
    price_counts = (
        facts.filter("preco_unitario > 0")
        .groupBy("sk_produto", "preco_unitario")
        .count()
    )
    quantiles = {"median_price": Fraction(1, 2)}
    medians = exact_quantiles(
        price_counts,
        ["sk_produto"],
        "preco_unitario",
        "count",
        quantiles,
        block_bits=[12],
    )
    medians = materialize(medians, "median-prices")
    direction = f"""CASE WHEN preco_unitario > {factor} * median_price THEN 'high'
                         WHEN {factor} * preco_unitario < median_price THEN 'low'
                    END AS direction"""
    return (
        lookup(facts, medians, "sk_produto", spread_by=FACTS.key, how="inner")
        .selectExpr(
            FACTS.key, "sk_produto", "preco_unitario", "median_price", direction
        )
        .filter("direction IS NOT NULL")
    )


def store_return_anomalies(spark: SparkSession, location: str) -> DataFrame:
    """Compute the z-score of each store's returns against those expected for its category mix."""
    facts = join_facts_to_dimensions(
        open_snapshot(spark, location), {STORES: [], PRODUCTS: ["categoria"]}
    )
    store_category_counts = facts.groupBy("sk_loja", "categoria").agg(
        F.expr("count(*) AS fact_rows"),
        F.expr("count_if(qtd_devolvida > 0) AS return_rows"),
    )
    category_window = Window.partitionBy("categoria")
    rate = F.sum("return_rows").over(category_window) / F.sum("fact_rows").over(
        category_window
    )
    store_stats = (
        store_category_counts.withColumn("rate", rate)
        .groupBy("sk_loja")
        .agg(
            F.expr("sum(fact_rows) AS fact_rows"),
            F.expr("sum(return_rows) AS return_rows"),
            F.expr("sum(fact_rows * rate) AS expected_returns"),
            F.expr("sqrt(sum(fact_rows * rate * (1 - rate))) AS deviation"),
        )
    )
    z_score = F.expr("try_divide(return_rows - expected_returns, deviation)")
    return store_stats.withColumn("z_score", z_score).drop("deviation")


def audit_sample(
    spark: SparkSession, location: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a uniform sample of ``size`` facts from each store, to check against receipts.

    Facts are ranked by a hash of their key, so the same ``seed`` gives the same sample regardless
    of partitioning or row order.
    """
    mart = open_snapshot(spark, location)
    facts = mart.read(FACTS).withColumn("lot", F.xxhash64(F.lit(seed), FACTS.key))
    sample = top_per_group(facts, ["sk_loja"], ["lot", FACTS.key], size, "draw")
    store_counts = totals_per_member(mart, STORES).selectExpr(
        "sk_loja", "fact_rows AS store_rows"
    )
    return sample.join(store_counts, "sk_loja").select(
        "sk_loja", "draw", "store_rows", FACTS.key, "receita_liquida"
    )


def duplicate_customer_clusters(spark: SparkSession, location: str) -> DataFrame:
    """Cluster likely duplicate customers, identifying each cluster by its minimum surrogate key.

    Two customers match if they share a date of birth and their names, ignoring case and whitespace,
    have an edit distance of at most one. Clusters are the connected components of the match graph.
    """
    normalized_name = F.regexp_replace(F.lower("nome_cliente"), f"{WHITESPACE}+", "")
    placeholder = NOT_INFORMED.lower().replace(" ", "")
    customers = (
        open_snapshot(spark, location)
        .read(CUSTOMERS)
        .withColumn("name", normalized_name)
    )
    match_keys = ("data_nascimento", "name")
    # Deduplicate exact matches first, so a heavily repeated record is a single graph node.
    nodes = (
        customers.filter(
            F.isnotnull("data_nascimento") & ~F.col("name").isin("", placeholder)
        )
        .groupBy(*match_keys)
        .agg(F.min("sk_cliente").alias("node"), F.count("*").alias("copies"))
    )
    nodes = materialize(nodes, "customer-identities")
    edges = find_one_edit_links(nodes, "node", "name", within=["data_nascimento"])
    clustered = (
        nodes.join(connected_components(edges), "node", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .selectExpr(*match_keys, "copies", "coalesce(component, node) AS cluster_key")
    )
    clustered = materialize(clustered, "customer-clusters")
    cluster_sizes = clustered.groupBy("cluster_key").agg(
        F.sum("copies").alias("cluster_size")
    )
    customers = lookup(
        customers, clustered.drop("copies"), match_keys, spread_by="sk_cliente"
    )
    return lookup(
        customers, cluster_sizes, "cluster_key", spread_by="sk_cliente"
    ).selectExpr(
        "sk_cliente",
        "coalesce(cluster_key, sk_cliente) AS cluster_key",
        "coalesce(cluster_size, 1) AS cluster_size",
    )
