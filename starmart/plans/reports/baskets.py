"""Market basket analysis. A basket is one customer's purchases in one store on one day."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from starmart.model import FACTS, VISIT_KEY, TableSource
from starmart.operators.baskets import Baskets
from starmart.sources.snapshots import open_snapshot


def product_companions(
    spark: SparkSession, location: str, size: int = 5, min_baskets: int = 2
) -> DataFrame:
    """Return the products most often bought together with each product, with confidence and lift."""
    baskets = _build_baskets(open_snapshot(spark, location))
    return baskets.top_companions(size, min_baskets).selectExpr(
        "anchor AS sk_produto",
        "rank AS companion_rank",
        "item AS companion",
        "shared AS shared_baskets",
        "shared / anchor_baskets AS confidence",
        f"shared / anchor_baskets * {baskets.count} / item_baskets AS lift",
    )


def frequent_product_sets(
    spark: SparkSession,
    location: str,
    max_size: int = 4,
    min_baskets: int = 3,
    min_support: Fraction = Fraction(1, 10_000),
) -> DataFrame:
    """Find frequent itemsets, with exact basket counts, as candidates for product bundles."""
    baskets = _build_baskets(open_snapshot(spark, location))
    min_support_count = max(min_baskets, math.ceil(min_support * baskets.count))
    return baskets.frequent_sets(min_support_count, max_size).selectExpr(
        "array_join(CAST(items AS array<string>), ',') AS products",
        "size(items) AS set_size",
        "shared AS baskets",
    )


def _build_baskets(mart: TableSource) -> Baskets:
    sales = mart.read(FACTS).filter("qtd_vendida > 0")
    line_items = sales.selectExpr(
        *VISIT_KEY, "sk_produto AS item", f"{FACTS.key} AS line"
    )
    return Baskets(line_items.dropna(), VISIT_KEY)
