"""Customer segmentation and churn prediction."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.model import CALENDAR
from starmart.plans.reports.customers import customer_histories, filter_known_customers
from starmart.plans.star import join_facts_to_dimensions
from starmart.sources.snapshots import open_snapshot
from starmart.workspace import materialize

# Visit counts and spending are long-tailed, so both are log-transformed.
SEGMENT_FEATURES = (
    "recency_days",
    "ln(purchase_days)",
    "ln(1 + greatest(receita_liquida, 0))",
)

# Visits per quarter while the customer was active; the extra 90 days smooth short histories.
VISIT_RATE = "90 * visits / (tenure_days - recency_days + 90)"
# Churn features and their prior weights, which regularise the fit toward a recency-only model.
CHURN_PRIOR = {
    "1D": -2.0,
    "sqrt(recency_days / {quiet_days})": 2.0,
    f"ln({VISIT_RATE})": 0.0,
}
# Regularisation strength grows with the training set, because an anomaly in the training period,
# such as a giveaway or a misdated load, does not average out over more customers.
LEAST_PULL, PULL_PER_EXAMPLE = 5.0, 0.1


def customer_segments(
    spark: SparkSession, location: str, segments: int = 5, seed: int = 0
) -> DataFrame:
    """Segment purchasing customers with k-means on standardised recency, frequency and spending.

    Segments are numbered by ascending spending, so segment 0 is always the lowest-spending one.
    """
    customers = customer_histories(open_snapshot(spark, location))
    stats = customers.selectExpr(
        *(f"struct(avg({f}), stddev_pop({f}))" for f in SEGMENT_FEATURES)
    )
    scaled_features = [
        (F.expr(feature) - mean) / stddev
        for feature, (mean, stddev) in zip(SEGMENT_FEATURES, stats.first())
        if stddev
    ]
    if not scaled_features:
        return customers.withColumn("segment", F.lit(0))
    features_df = customers.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(k=segments, seed=seed, maxIter=50, tol=0.01).fit(features_df)
    cluster_spend = [centroid[-1] for centroid in model.clusterCenters()]
    cluster_order = sorted(range(len(cluster_spend)), key=cluster_spend.__getitem__)
    segment = (
        F.array_position(F.lit(cluster_order), F.col("prediction")).cast("int") - 1
    )
    return model.transform(features_df).select(
        *customers.columns, segment.alias("segment")
    )


def customer_churn_model(
    spark: SparkSession, location: str, quiet_days: int = 180
) -> DataFrame:
    """Return each customer's churn probability and label (no purchase in the last ``quiet_days``).

    Predictions use only data available at the start of that period. The model is a logistic
    regression on recency and visit rate, regularised toward a recency-only prior. It is trained on
    the preceding period, whose labels were already known at the cutoff.
    """
    mart = open_snapshot(spark, location)
    facts = join_facts_to_dimensions(mart, {CALENDAR: ["unix_date(data) AS day"]})
    visits = filter_known_customers(facts.select("sk_cliente", "day").distinct(), mart)
    visits = materialize(visits, "customer-visits")
    cutoff = (visits.agg(F.max("day")).first()[0] or 0) - quiet_days
    train_visits = visits.filter(F.col("day") <= cutoff)
    train_df = materialize(
        _churn_features_as_of(train_visits, cutoff - quiet_days), "churn-examples"
    )
    features = [
        F.expr(feature.format(quiet_days=quiet_days)) for feature in CHURN_PRIOR
    ]
    probability = _predict_probability(
        features, _fit_logistic_regression(train_df, features)
    ).alias("probability")
    return _churn_features_as_of(visits, cutoff).select(
        "sk_cliente", "recency_days", "churned", probability
    )


def _churn_features_as_of(visits: DataFrame, cutoff: int) -> DataFrame:
    """Compute customer features as of day ``cutoff``; customers with no later visit are churned."""
    as_of_filter = f"FILTER (WHERE day <= {cutoff})"
    histories = visits.groupBy("sk_cliente").agg(
        F.expr(f"{cutoff} - max(day) {as_of_filter} AS recency_days"),
        F.expr(f"{cutoff} - min(day) AS tenure_days"),
        F.expr(f"count(*) {as_of_filter} AS visits"),
        F.expr(f"max(day) <= {cutoff} AS churned"),
    )
    return histories.filter("visits > 0")


def _fit_logistic_regression(train_df: DataFrame, features: list[Column]) -> np.ndarray:
    """Fit by damped Newton steps, one aggregation each. The intercept is only weakly penalised."""
    prior = np.array(list(CHURN_PRIOR.values()))
    penalty = np.diag(
        [1, *[LEAST_PULL + PULL_PER_EXAMPLE * train_df.count()] * (len(prior) - 1)]
    )
    weights = prior
    for _ in range(25):
        probability = _predict_probability(features, weights)
        terms = [(F.col("churned").cast("int") - probability) * x for x in features]
        terms += [
            probability * (1 - probability) * x * y for x in features for y in features
        ]
        sums = train_df.agg(*(F.zeroifnull(F.sum(term)) for term in terms)).first()
        gradient, *hessian = np.reshape(sums, (-1, len(prior)))
        step = np.linalg.solve(
            hessian + penalty, gradient - penalty @ (weights - prior)
        )
        weights = weights + step / max(1, abs(step).max())
        if abs(step).max() < 1e-3:
            break
    # Round for reproducibility: the last digits depend on summation order, which varies by run.
    return weights.round(4)


def _predict_probability(features: list[Column], weights: np.ndarray) -> Column:
    return 1 / (1 + F.exp(-sum(w * x for w, x in zip(weights.tolist(), features))))
