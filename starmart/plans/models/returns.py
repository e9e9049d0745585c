"""Model that predicts the probability of a sale being returned."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.model import CALENDAR, FACTS, PRODUCTS, TableSource
from starmart.operators.lookup import lookup, lookup_each
from starmart.plans.star import join_facts_to_dimensions
from starmart.sources.snapshots import open_snapshot
from starmart.workspace import materialize

# Features available at the time of sale, in the order their effects are fitted. The price is
# bucketed into tenths of the list price.
RETURN_FEATURES = {
    "category": "categoria",
    "store": "sk_loja",
    "price": "least(greatest(round(try_divide(10 * double(preco_unitario), list_price)), 0), 15)",
    "units": "least(greatest(qtd_vendida, -1), 8)",
    "month": "mes",
}
# Smoothing prior: shrink each effect toward zero by adding this many sales at the expected rate.
PRIOR_SALES = 100


def return_risk_model(spark: SparkSession, location: str) -> DataFrame:
    """Predict the return probability of each sale in the latest year, training on earlier years.

    The model adds one effect per feature to the baseline log odds. Each effect is fitted to the
    residual of the previous ones, so a store's effect is adjusted for its category mix. Training
    uses counts per feature combination, so its input does not grow with the number of sales.
    """
    sales = _sales_with_features(open_snapshot(spark, location))
    counts = sales.groupBy("ano", *RETURN_FEATURES).agg(
        F.expr("count(*) AS sales"), F.expr("count_if(returned) AS returns")
    )
    counts = materialize(counts, "return-counts")
    latest_year = F.lit(counts.agg(F.max("ano")).first()[0])
    effects, log_odds = _fit_feature_effects(counts.filter(F.col("ano") < latest_year))
    scored = lookup_each(
        sales.filter(F.col("ano") == latest_year), effects, spread_by=FACTS.key
    )
    return scored.select(FACTS.key, "returned", _sigmoid(log_odds).alias("probability"))


def _sales_with_features(mart: TableSource) -> DataFrame:
    products = mart.read(PRODUCTS).selectExpr(
        "sk_produto", "categoria", "double(preco_unitario) AS list_price"
    )
    facts = join_facts_to_dimensions(mart, {CALENDAR: ["ano", "mes"]})
    # Hash the features so that nulls get their own level; a null join key would never match.
    return lookup(facts, products, "sk_produto", spread_by=FACTS.key).selectExpr(
        FACTS.key,
        "ano",
        "qtd_devolvida > 0 AS returned",
        *(
            f"xxhash64({expr}) AS {feature}"
            for feature, expr in RETURN_FEATURES.items()
        ),
    )


def _fit_feature_effects(counts: DataFrame) -> tuple[dict[str, DataFrame], Column]:
    """Return an effect table per feature and the log odds expression for rows joined to them."""
    odds = "(coalesce(sum(returns), 0) + 0.5D) / (coalesce(sum(sales - returns), 0) + 0.5D)"
    effects = {}
    log_odds = F.lit(counts.selectExpr(f"ln({odds})").first()[0])
    for feature in RETURN_FEATURES:
        effects[feature] = materialize(
            _effect(counts, feature, log_odds), f"{feature}-effect"
        )
        counts = lookup(
            counts, effects[feature], feature, spread_by=tuple(RETURN_FEATURES)
        )
        log_odds += F.coalesce(f"{feature}_effect", F.lit(0.0))
    return effects, log_odds


def _effect(counts: DataFrame, feature: str, log_odds: Column) -> DataFrame:
    """Compute the smoothed observed minus expected log odds for each level of ``feature``."""
    levels = counts.groupBy(feature).agg(
        F.sum("sales").alias("sales"),
        F.sum("returns").alias("returns"),
        (F.sum(F.col("sales") * _sigmoid(log_odds)) / F.sum("sales")).alias("expected"),
    )
    effect = f"""ln(1 + returns / ({PRIOR_SALES} * expected))
               - ln(1 + (sales - returns) / ({PRIOR_SALES} * (1 - expected)))"""
    # Round for reproducibility: the last digits depend on summation order, which varies by run.
    return levels.selectExpr(feature, f"round({effect}, 6) AS {feature}_effect")


def _sigmoid(log_odds: Column) -> Column:
    """Apply the logistic function, clamping the input so the result is strictly between 0 and 1."""
    return 1 / (1 + F.exp(-F.least(F.greatest(log_odds, F.lit(-30)), F.lit(30))))
