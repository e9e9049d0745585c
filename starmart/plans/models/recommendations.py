"""Product recommendations for each customer, based on purchases by similar customers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.model import CALENDAR, CUSTOMERS, PRODUCTS
from starmart.operators.lookup import lookup
from starmart.operators.ordering import add_running_totals, top_per_group
from starmart.operators.shaping import union_by_name
from starmart.operators.sizing import get_shuffle_partitions
from starmart.plans.star import join_facts_to_dimensions
from starmart.sources.snapshots import open_snapshot
from starmart.workspace import materialize

# Weight of peer group popularity in a product's score. Global popularity gets the remainder.
PEER_WEIGHT = 0.3
# Peer group ID reserved for the global ranking, which applies to all customers.
GLOBAL_PEER_GROUP = 0
# Chunk size for rank ranges, to limit skew from customers who have bought most of the catalogue.
RANK_POSITIONS_PER_TASK = 4096


def product_recommendations(
    spark: SparkSession, location: str, size: int = 10
) -> DataFrame:
    """Return each customer's top unpurchased products, holding out the latest year for testing."""
    attributes = {
        CALENDAR: ["ano"],
        PRODUCTS: ["xxhash64(categoria) AS category"],
        CUSTOMERS: [],
    }
    purchases = (
        join_facts_to_dimensions(open_snapshot(spark, location), attributes)
        .filter("qtd_vendida > 0")
        .groupBy("sk_cliente", "sk_produto", "category")
        .agg(F.min("ano").alias("first_year"), F.max("ano").alias("last_year"))
    )
    purchases = materialize(purchases, "purchases")
    latest_year = purchases.agg(F.max("last_year")).first()[0]
    return recommend(purchases.filter(F.col("first_year") < F.lit(latest_year)), size)


def recommend(purchases: DataFrame, size: int) -> DataFrame:
    """Return the top ``size`` recommendations for each customer.

    ``purchases`` holds distinct ``sk_cliente`` and ``sk_produto`` pairs with a numeric
    ``category``. Customers with the same most-purchased category form a peer group. A product's
    score (``appeal``) is a weighted average of its purchase rates in the peer group and overall.

    This avoids a cross join of customers and products. For a customer with ``n`` purchases, the
    top ``size`` unpurchased products are within the first ``n + size`` positions of the peer group
    ranking or, for products no peer has bought, the global ranking. The result is exact and the
    cost is linear in the number of purchases.
    """
    customers = (
        purchases.groupBy("sk_cliente", "category")
        .count()
        .groupBy("sk_cliente")
        .agg(
            F.expr("max(struct(count, category)).category AS peers"),
            F.expr("sum(count) AS bought"),
        )
    )
    customers = materialize(customers, "peer-groups")
    rankings = materialize(_build_rankings(purchases, customers), "rankings")
    positions = _candidate_rank_positions(customers, rankings, size)
    scored = lookup(
        positions, rankings.drop("peers"), "place", spread_by="sk_cliente", how="inner"
    )
    # Purchase rows have a null appeal, so any null marks a customer-product pair as purchased.
    candidates = (
        union_by_name([scored, purchases])
        .groupBy("sk_cliente", "sk_produto")
        .agg(
            F.expr("max(appeal) AS score"),
            F.expr("bool_and(appeal IS NOT NULL) AS is_new"),
        )
        .filter("is_new")
    )
    sort_order = [F.desc("score"), "sk_produto"]
    recommendations = top_per_group(
        candidates, ["sk_cliente"], sort_order, size, "list_rank"
    )
    return recommendations.select("sk_cliente", "list_rank", "sk_produto", "score")


def _candidate_rank_positions(
    customers: DataFrame, rankings: DataFrame, size: int
) -> DataFrame:
    """Return one row per customer and candidate ``place`` in the peer group and global rankings."""
    bounds = rankings.groupBy("peers").agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )
    memberships = customers.withColumn(
        "peers", F.explode(F.array("peers", F.lit(GLOBAL_PEER_GROUP)))
    )
    return (
        lookup(memberships, bounds, "peers", spread_by="sk_cliente", how="inner")
        .withColumn("last", F.expr(f"least(last, first + bought + {size - 1})"))
        .withColumn(
            "start",
            F.expr(f"explode(sequence(first, last, {RANK_POSITIONS_PER_TASK}))"),
        )
        .repartition(
            get_shuffle_partitions(customers.sparkSession), "sk_cliente", "start"
        )
        .withColumn(
            "stop", F.expr(f"least(last, start + {RANK_POSITIONS_PER_TASK - 1})")
        )
        .selectExpr("sk_cliente", "explode(sequence(start, stop)) AS place")
    )


def _build_rankings(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Build the peer group and global rankings, numbered in one continuous sequence.

    The result has the columns ``place``, ``peers``, ``sk_produto`` and ``appeal``.
    """
    group_sizes = customers.groupBy("peers").agg(F.count("*").alias("members"))
    buyer_counts = (
        lookup(purchases, customers, "sk_cliente", spread_by="sk_produto", how="inner")
        .groupBy("peers", "sk_produto")
        .agg(F.count("*").alias("buyers"))
    )
    global_scores = purchases.groupBy("sk_produto").agg(
        ((1 - PEER_WEIGHT) * F.count("*") / max(customers.count(), 1)).alias("appeal")
    )
    blended_scores = (
        lookup(buyer_counts, group_sizes, "peers", spread_by="sk_produto", how="inner")
        .join(global_scores, "sk_produto")
        .selectExpr(
            "peers",
            "sk_produto",
            f"appeal + {PEER_WEIGHT}D * buyers / members AS appeal",
        )
    )
    scores = union_by_name(
        [blended_scores, global_scores.withColumn("peers", F.lit(GLOBAL_PEER_GROUP))]
    )
    ranked = add_running_totals(
        scores, ["peers", F.desc("appeal"), "sk_produto"], {"place": F.lit(1)}
    )
    return ranked.select("place", *scores.columns)
