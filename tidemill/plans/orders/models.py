"""Spark ML models for promotion propensity, cabin imputation and route segmentation."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions import utc_day
from tidemill.functions.travel import BUSINESS, ECONOMY, FIRST
from tidemill.operators import (
    count_by,
    most_frequent,
    null_safe_join,
    require_non_null,
    select_columns,
)
from tidemill.plans.orders.cleaning import cleaned
from tidemill.plans.orders.feed import deduplicate_orders
from tidemill.sinks import write_json_records
from tidemill.storage.scratch import cut_lineage, stage

log = logging.getLogger(__name__)

_SHARED_FEATURES = ("channel", "country_code", "lead_band", "no_pax")
PROMO_FEATURES = (*_SHARED_FEATURES, "ticket_class")
CABIN_FEATURES = (*_SHARED_FEATURES, "destination_route", "has_promo")
ROUTE_SHARES = ("front_share", "economy_share", "promo_share")

_HASHED_FEATURES = 2**13

# Precision of the Gaussian prior on each coefficient (L2 regularisation). Categories with more
# orders are shrunk less.
_PRIOR_PRECISION = 10.0

_CLUSTERING_ATTEMPTS = 5


def promo_propensity(feed: DataFrame, train_before: datetime, output: str) -> DataFrame:
    """Train on orders before `train_before` and predict the promotion `probability` of later ones.

    The model is saved to `<output>/promo_model` and reloaded for scoring. The log losses of the
    model and of a per-channel promotion rate baseline are written to `<output>/promo_evaluation`.
    """
    orders = (
        _build_order_features(feed)
        .withColumn("label", F.col("has_promo"))
        .dropna(subset="label")
    )
    is_train = F.col("ordered_at") < train_before
    model_path = f"{output}/promo_model"
    train_df = orders.filter(is_train)
    _train_classifier(train_df, PROMO_FEATURES, 2, model_path)
    predictions = _with_probabilities(orders.filter(~is_train), model_path)
    clipped_prob = F.greatest(
        F.lit(1e-9), F.least(F.lit(1 - 1e-9), F.col("probabilities")[1])
    )
    scored = cut_lineage(
        select_columns(
            predictions, "order_id", "label", "channel", probability=clipped_prob
        )
    )

    def log_loss(probability: Column) -> Column:
        return -F.log(
            F.when(F.col("label") == 1, probability).otherwise(1 - probability)
        )

    smoothed_rate = (F.sum("label") + 1) / (F.count("*") + 2)
    channel_rates = train_df.groupBy("channel").agg(smoothed_rate.alias("rate"))
    group_metrics = scored.groupBy("channel", "label").agg(
        F.count("*").alias("n"), F.avg(log_loss(F.col("probability"))).alias("model")
    )
    baseline = log_loss(F.coalesce("rate", F.lit(0.5)))
    comparison = null_safe_join(
        group_metrics, channel_rates, ["channel"], "left"
    ).withColumn("baseline", baseline)
    _report_metrics(comparison, "log_loss", f"{output}/promo_evaluation")
    return scored.drop("channel")


def impute_cabins(feed: DataFrame, train_before: datetime, output: str) -> DataFrame:
    """Train on labelled orders before `train_before` and predict the cabin of all other orders.

    The model is saved to `<output>/cabin_model` and reloaded for scoring. The accuracies of the
    model and of a per-country mode baseline are written to `<output>/cabin_evaluation`.
    """
    orders = _build_order_features(feed)
    known_class = F.col("ticket_class")
    is_train = (
        known_class.isNotNull() & (F.col("ordered_at") < train_before)
    ).eqNullSafe(True)
    train_df = orders.filter(is_train).withColumn("label", known_class - 1)
    _train_classifier(train_df, CABIN_FEATURES, ECONOMY, f"{output}/cabin_model")
    confidence = F.array_max("probabilities")
    predictions = select_columns(
        _with_probabilities(orders.filter(~is_train), f"{output}/cabin_model"),
        "order_id",
        "raw_country",
        known_class=known_class,
        predicted_class=F.array_position("probabilities", confidence).cast("int"),
        confidence=confidence,
    ).transform(cut_lineage)

    counts = count_by(train_df, ["raw_country", "ticket_class"])
    country_modes = counts.groupBy("raw_country").agg(
        most_frequent(known_class, "count").alias("usual")
    )
    global_mode = train_df.agg(F.mode(known_class, deterministic=True)).scalar()
    is_correct = (F.col("predicted_class") == F.col("known_class")).cast("int")
    group_metrics = (
        require_non_null(predictions, ["known_class"])
        .groupBy("raw_country", "known_class")
        .agg(F.count("*").alias("n"), F.avg(is_correct).alias("model"))
    )
    baseline = (F.coalesce("usual", global_mode) == F.col("known_class")).cast("int")
    comparison = group_metrics.join(country_modes, "raw_country", "left").withColumn(
        "baseline", baseline
    )
    _report_metrics(comparison, "accuracy", f"{output}/cabin_evaluation")
    return predictions.drop("raw_country")


def segment_routes(
    feed: DataFrame, output: str, k: int = 5, min_orders: int = 10
) -> DataFrame:
    """Cluster routes into at most `k` segments by cabin mix and promotion use.

    Routes with fewer than `min_orders` orders are excluded and the rest are weighted equally.
    The centroids are written to `<output>/segment_centres`.
    """
    cabin = F.col("ticket_class")
    conditions = (
        cabin.isin(FIRST, BUSINESS),
        cabin == ECONOMY,
        F.col("has_promo") == 1,
    )
    routes = (
        deduplicate_orders(feed, "destination_route", "ticket_class", "has_promo")
        .dropna()
        .groupBy("destination_route")
        .agg(
            F.count("*").alias("n_orders"),
            *(
                F.avg(cond.cast("int")).alias(name)
                for name, cond in zip(ROUTE_SHARES, conditions)
            ),
        )
        .filter(F.col("n_orders") >= min_orders)
        .withColumn("features", array_to_vector(F.array(*ROUTE_SHARES)))
        .transform(cut_lineage)
    )
    segments = _cluster(routes, min(k, routes.select(*ROUTE_SHARES).distinct().count()))
    centroids = segments.groupBy("segment").agg(
        F.count("*").alias("n_routes"),
        *(F.avg(name).alias(name) for name in ROUTE_SHARES),
    )
    centroids.write.parquet(f"{output}/segment_centres", mode="overwrite")
    return segments.drop("features")


def _cluster(points: DataFrame, k: int) -> DataFrame:
    """Run k-means, retrying with a new seed in the rare case that a cluster is empty."""
    if k < 2:
        return points.withColumn("segment", F.lit(0))
    for seed in range(_CLUSTERING_ATTEMPTS):
        model = KMeans(
            k=k, seed=seed, tol=2e-3, maxIter=300, predictionCol="segment"
        ).fit(points)
        if all(model.summary.clusterSizes):
            break
    return model.transform(points)


def _build_order_features(feed: DataFrame) -> DataFrame:
    lead_days = F.datediff(cleaned("departure_date"), utc_day("ordered_at"))
    orders = deduplicate_orders(
        feed,
        "ordered_at",
        "country_code",
        "destination_route",
        "ticket_class",
        "no_pax",
        "has_promo",
        channel=cleaned("acquisition_type"),
        raw_country=F.col("country_code"),
        lead_band=F.floor(F.log2(lead_days + 1)),
    )
    return stage(orders, "order-features")


def _train_classifier(
    train_df: DataFrame, features: Sequence[str], n_classes: int, path: str
) -> None:
    """Fit and save a logistic regression on hashed categorical features.

    Identical examples are aggregated into one weighted row, so each optimiser iteration scans far
    fewer rows. One pseudo-example with null features per class ensures every class is represented.
    """
    priors = select_columns(
        train_df.sparkSession.range(n_classes, numPartitions=1),
        label=F.col("id"),
        count=F.lit(1),
    )
    weighted_df = count_by(train_df, [*features, "label"]).unionByName(
        priors, allowMissingColumns=True
    )
    weighted_df = cut_lineage(weighted_df)
    (n_examples,) = weighted_df.agg(F.sum("count")).first()
    hasher = FeatureHasher(
        inputCols=list(features),
        categoricalCols=list(features),
        numFeatures=_HASHED_FEATURES,
        outputCol="features",
    )
    classifier = LogisticRegression(
        weightCol="count",
        regParam=_PRIOR_PRECISION / n_examples,
        standardization=False,
        tol=1e-3,
    )
    Pipeline(stages=[hasher, classifier]).fit(weighted_df).write().overwrite().save(
        path
    )


def _with_probabilities(orders: DataFrame, model_path: str) -> DataFrame:
    scored = PipelineModel.load(model_path).transform(orders)
    return select_columns(
        scored, *orders.columns, probabilities=vector_to_array("probability")
    )


def _report_metrics(group_metrics: DataFrame, metric: str, path: str) -> None:
    """Write and log the means of `model` and `baseline`, weighted by group size `n`."""
    weighted_means = [
        F.try_divide(F.sum(F.col("n") * F.col(name)), F.sum("n")).alias(
            f"{name}_{metric}"
        )
        for name in ("model", "baseline")
    ]
    evaluation = cut_lineage(
        group_metrics.agg(F.sum("n").alias("n_orders"), *weighted_means)
    )
    write_json_records(evaluation, path)
    log.info("evaluation stored in %s: %s", path, evaluation.first().asDict())
