"""Predict missing product categories so that category reports can include those products."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.cells import trim_whitespace
from starmart.model import PRODUCTS
from starmart.operators.lookup import lookup
from starmart.operators.shaping import union_by_name
from starmart.sources.snapshots import open_snapshot
from starmart.workspace import materialize

# One in this many labelled products is held out of training to evaluate the predictions.
HOLDOUT_MODULUS = 5

BRAND_FEATURES = "array_compact(array('brand ' || marca))"
# Brand, product name tokens and two overlapping log-price buckets.
ALL_FEATURES = rf"""array_distinct(array_compact(concat(
    {BRAND_FEATURES},
    coalesce(regexp_extract_all(lower(nome_produto), r'[\p{{L}}\p{{M}}]+', 0), array()),
    array('price ' || floor(ln(preco_unitario)), 'price near ' || round(ln(preco_unitario))))))"""


def suggest_missing_category(spark: SparkSession, location: str) -> DataFrame:
    """Predict a category for each unlabelled product and for a 20% holdout of labelled products.

    Name and price features are used only if cross-validation shows that they improve on the brand
    alone. Categories are trimmed and lowercased before comparison. Holdout rows include their
    ``known_category`` so that accuracy can be measured.
    """
    label = F.nullif(F.lower(trim_whitespace("categoria")), F.lit(""))
    products = (
        open_snapshot(spark, location)
        .read(PRODUCTS)
        .withColumn("known_category", label)
    )
    is_train = F.expr(
        f"known_category IS NOT NULL AND id_produto % {HOLDOUT_MODULUS} != 0"
    )
    features_sql = (
        ALL_FEATURES
        if _all_features_outperform_brand(products.filter(is_train))
        else BRAND_FEATURES
    )
    predictions = _predict_categories(
        products.filter(is_train), products.filter(~is_train), features_sql
    )
    return predictions.select("id_produto", "known_category", "suggested_category")


def _all_features_outperform_brand(train_df: DataFrame) -> bool:
    """Return whether all features beat brand alone by over two standard errors in two-fold CV."""
    fold = F.pmod(
        F.xxhash64("nome_produto", "marca", "preco_unitario", "custo_unitario"), 2
    )
    cv_predictions = (
        _predict_categories(train_df, train_df, features_sql, fold).withColumn(
            "side", F.lit(sign)
        )
        for features_sql, sign in ((ALL_FEATURES, 1), (BRAND_FEATURES, -1))
    )
    correct_df = union_by_name(cv_predictions).filter(
        "suggested_category = known_category"
    )
    margins = correct_df.groupBy("sk_produto").agg(F.sum("side").alias("margin"))
    return bool(
        margins.selectExpr("sum(margin) > 2 * sqrt(sum(abs(margin)))").first()[0]
    )


def _predict_categories(
    train_df: DataFrame,
    scoring_df: DataFrame,
    features_sql: str,
    fold: Column | None = None,
) -> DataFrame:
    """Predict each product's highest-scoring category, using the other fold if ``fold`` is given.

    Products with no features seen in training fall back to the most frequent category.
    """
    own_fold, other_fold = (F.lit(0), F.lit(0)) if fold is None else (fold, 1 - fold)
    feature = F.explode_outer(F.expr(features_sql)).alias("clue")
    train_features = train_df.select(
        own_fold.alias("half"), feature, F.col("known_category").alias("category")
    )
    weights = materialize(
        _compute_feature_weights(train_features.filter("clue IS NOT NULL")),
        "category-evidence",
    )
    class_counts = train_df.groupBy("known_category").count()
    (majority_class,) = class_counts.selectExpr(
        "min(struct(-count, known_category)).known_category"
    ).first()
    product_cols = ["sk_produto", "id_produto", "known_category"]
    scoring_features = scoring_df.select(
        *product_cols, other_fold.alias("half"), feature
    )
    return (
        lookup(scoring_features, weights, ("half", "clue"), spread_by="sk_produto")
        .groupBy(*product_cols, "category")
        .agg(F.expr("round(sum(weight), 12) AS score"))
        .groupBy(*product_cols)
        .agg(
            F.expr(
                "min(struct(-score, category)) FILTER (WHERE score IS NOT NULL) AS best"
            )
        )
        .select(
            *product_cols,
            F.coalesce("best.category", F.lit(majority_class)).alias(
                "suggested_category"
            ),
        )
    )


def _compute_feature_weights(df: DataFrame) -> DataFrame:
    """Compute a ``weight`` below 1 for each observed feature and category pair.

    The weight is the category's share of the products with that feature, times the smoothed
    probability that two of those products share a category. A discriminative token such as "boots"
    therefore outweighs several generic ones such as "blue".
    """
    count = F.col("count").cast("double")
    window = Window.partitionBy("half", "clue")
    total = F.sum(count).over(window)
    purity = (F.sum(count * (count - 1)).over(window) + 0.1) / (total * (total - 1) + 1)
    return df.groupBy(*df.columns).count().withColumn("weight", count / total * purity)
