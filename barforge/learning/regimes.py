"""Market regime detection by clustering symbol-months on drift and volatility."""

import json
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from barforge.functions.dates import month_start
from barforge.operators.series import compute_clipped_log_returns
from barforge.runtime import materialize_with_count
from barforge.sources.filesystem import create_text, read_text

FEATURES = ("drift", "realized")
MAX_ITERATIONS = 200


@dataclass(frozen=True)
class RegimeModel:
    """Per-feature mean and standard deviation, and each regime's centroid in standardized units."""

    scaling: dict[str, list[float]]
    centres: list[list[float]]

    def standardized(self) -> list[Column]:
        """Return the z-score of each feature, or 0 for a constant feature."""
        feature_stats = self.scaling.items()
        return [
            (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, (mean, stddev) in feature_stats
        ]

    def distances(self) -> Column:
        """Return the squared Euclidean distance from a row to each centroid."""
        point = self.standardized()
        return F.array(
            *[
                sum((x - c) ** 2 for x, c in zip(point, centroid))
                for centroid in self.centres
            ]
        )

    def regime(self) -> Column:
        """Return the index of the centroid nearest to a row."""
        distances = self.distances()
        return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")

    def save(self, spark: SparkSession, folder: str) -> None:
        create_text(spark, f"{folder}/regimes.json", json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        return cls(**json.loads(read_text(spark, f"{folder}/regimes.json")))


def compute_monthly_features(bars: DataFrame, min_returns: int = 10) -> DataFrame:
    """Compute the mean and RMS daily return for each symbol-month with at least ``min_returns`` returns."""
    daily_return = F.col("day_return")
    return (
        compute_clipped_log_returns(bars)
        .groupBy("symbol", month_start(F.col("trade_date")).alias("month_start"))
        .agg(
            F.avg(daily_return).alias("drift"),
            F.sqrt(F.avg(daily_return * daily_return)).alias("realized"),
            F.count("*").alias("returns"),
        )
        .filter(F.col("returns") >= min_returns)
        .drop("returns")
    )


def fit_regimes(
    features_df: DataFrame, num_regimes: int = 4, seed: int = 0
) -> RegimeModel:
    """Fit a k-means model and number the regimes by ascending volatility.

    The model has fewer than ``num_regimes`` regimes only if there are fewer distinct points.
    """
    stats_df = features_df.agg(
        *[F.array(F.avg(name), F.stddev_pop(name)).alias(name) for name in FEATURES]
    )
    scaling = stats_df.first().asDict()
    scaled_df = features_df.select(
        array_to_vector(F.array(*RegimeModel(scaling, []).standardized())).alias(
            "features"
        )
    )
    kmeans_model = KMeans(
        k=num_regimes, seed=seed, maxIter=MAX_ITERATIONS, tol=0.005
    ).fit(scaled_df)
    model = RegimeModel(
        scaling, [centroid.tolist() for centroid in kmeans_model.clusterCenters()]
    )
    clusters = _summarize_clusters(features_df, model)
    if len(clusters) < num_regimes:
        model, clusters = _reseed_empty_clusters(features_df, model, num_regimes)
    return RegimeModel(scaling, [model.centres[cluster.regime] for cluster in clusters])


def assign_regimes(bars: DataFrame, folder: str) -> DataFrame:
    """Fit a regime model, save it to ``folder`` and label each symbol-month with its ``regime``."""
    features_df, row_count = materialize_with_count(compute_monthly_features(bars))
    if not row_count:
        return features_df.withColumn("regime", F.lit(None).cast("int"))
    fit_regimes(features_df).save(bars.sparkSession, folder)
    return features_df.withColumn(
        "regime", RegimeModel.load(bars.sparkSession, folder).regime()
    )


def _summarize_clusters(features_df: DataFrame, model: RegimeModel) -> list[Row]:
    """Return the non-empty clusters by ascending volatility, each with its ``mean`` and ``farthest`` point."""
    point = F.array(*model.standardized())
    farthest = F.max(
        F.struct(F.array_min(model.distances()).alias("distance"), point.alias("point"))
    )
    clusters_df = features_df.groupBy(model.regime().alias("regime")).agg(
        F.count("*").alias("members"),
        F.avg("realized").alias("level"),
        F.array(*map(F.avg, model.standardized())).alias("mean"),
        F.when(F.min(point) != F.max(point), farthest).alias("farthest"),
    )
    return sorted(clusters_df.collect(), key=lambda cluster: cluster.level)


def _reseed_empty_clusters(
    features_df: DataFrame, model: RegimeModel, num_regimes: int
) -> tuple[RegimeModel, list[Row]]:
    """Run k-means to convergence, reseeding each empty cluster with the farthest point of a splittable cluster."""
    clusters = _summarize_clusters(features_df, model)
    for _ in range(MAX_ITERATIONS):
        previous_sizes = [cluster.members for cluster in clusters]
        candidates = sorted(
            (cluster.farthest for cluster in clusters if cluster.farthest), reverse=True
        )
        new_centroids = [
            candidate.point for candidate in candidates[: num_regimes - len(clusters)]
        ]
        model = RegimeModel(
            model.scaling, [cluster.mean for cluster in clusters] + new_centroids
        )
        clusters = _summarize_clusters(features_df, model)
        if previous_sizes == [cluster.members for cluster in clusters]:
            break
    return model, clusters
