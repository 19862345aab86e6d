"""Unsupervised learning on the readings: operating mode clustering and anomaly detection."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions.rates import percent
from lotwise.functions.values import passed
from lotwise.learning.features import FeatureSpace, squared_norm
from lotwise.plans.joins import lookup
from lotwise.plans.scratch import checkpoint

# A cluster with less than this fraction of the lots represents outliers rather than an operating mode.
MIN_CLUSTER_FRACTION = 0.02

# A principal component with less variance than this is rounding noise.
MIN_VARIANCE = 1e-9


def _with_vector(lots: DataFrame) -> DataFrame:
    return lots.withColumn("vector", array_to_vector(F.col("features")))


def _fit_kmeans(vectors: DataFrame, k: int, max_starts: int) -> KMeansModel:
    """Fit k-means, restarting with a new seed while any cluster is too small. Return the lowest-cost model."""
    models = []
    for seed in range(max_starts):
        estimator = KMeans(
            featuresCol="vector",
            predictionCol="mode",
            k=k,
            seed=seed,
            tol=0.01,
            maxIter=100,
        )
        models.append(estimator.fit(vectors))
        sizes = models[-1].summary.clusterSizes
        if min(sizes) >= MIN_CLUSTER_FRACTION * sum(sizes):
            break
    return min(models, key=lambda model: model.summary.trainingCost)


def _fill_empty_clusters(
    assignments: DataFrame, empty_clusters: list[int]
) -> DataFrame:
    """Fill each cluster k-means left empty with all copies of one vector from a cluster with differing vectors."""
    for cluster in empty_clusters:
        bounds = assignments.groupBy("mode").agg(
            F.min("features").alias("low"), F.max("features").alias("high")
        )
        source_cluster = (
            bounds.filter(F.col("low") != F.col("high")).orderBy("mode").first()
        )
        if source_cluster is None:
            break
        should_reassign = F.col("features") == F.lit(np.array(source_cluster.high))
        assignments = assignments.withColumn(
            "mode", F.when(should_reassign, cluster).otherwise(F.col("mode"))
        )
    return assignments


def cluster_lots(
    lots: DataFrame, readings: DataFrame, k: int = 4, max_starts: int = 4
) -> DataFrame:
    """Cluster lots into operating modes, returning each lot's ``cluster_id`` and that cluster's yield.

    There are ``k`` clusters, numbered by descending size, unless there are fewer distinct vectors.
    """
    space = FeatureSpace.of(lots, readings)
    if space.width:
        features = space.vectors(lots, readings).select(
            "lot_code", "pass_fail", "features"
        )
        vectors = _with_vector(checkpoint(features))
        kmeans_model = _fit_kmeans(vectors, k, max_starts)
        empty_clusters = [
            cluster
            for cluster, size in enumerate(kmeans_model.summary.clusterSizes)
            if not size
        ]
        assignments = _fill_empty_clusters(
            kmeans_model.transform(vectors), empty_clusters
        )
    else:
        assignments = lots.withColumn("mode", F.lit(0))

    size_rank = (
        F.row_number().over(Window.orderBy(F.desc("n_lots"), "mode")).cast("bigint")
    )
    clusters = checkpoint(
        assignments.groupBy("mode")
        .agg(F.count("*").alias("n_lots"), F.count_if(passed()).alias("n_passed"))
        .select(
            "mode",
            size_rank.alias("cluster_id"),
            percent("n_passed", "n_lots").alias("cluster_yield_pct"),
        )
    )
    return lookup(assignments.select("lot_code", "mode"), clusters, "mode").drop("mode")


def anomaly_scores(
    lots: DataFrame, readings: DataFrame, n_components: int = 3
) -> DataFrame:
    """Compute two PCA-based multivariate process control statistics for every lot.

    ``pattern_score`` is Hotelling's T-squared: how extreme the lot is along the principal components.
    ``residual_score`` is the squared reconstruction error (Q statistic).
    """
    space = FeatureSpace.of(lots, readings)
    if not space.width:
        return lots.select(
            "lot_code",
            F.lit(0.0).alias("pattern_score"),
            F.lit(0.0).alias("residual_score"),
        )

    vectors = _with_vector(
        checkpoint(space.vectors(lots, readings).select("lot_code", "features"))
    )
    pca_model = PCA(
        k=min(n_components, space.width), inputCol="vector", outputCol="projection"
    ).fit(vectors)
    variances = pca_model.explainedVariance.toArray() * space.total_variance
    stddevs = np.sqrt(variances[variances > MIN_VARIANCE])

    projection = F.col("projection")
    whitened = F.zip_with(projection, F.lit(stddevs), lambda x, stddev: x / stddev)
    reconstruction_error = squared_norm(F.col("features")) - squared_norm(projection)
    return (
        pca_model.transform(vectors)
        .withColumn("projection", F.slice(vector_to_array(projection), 1, len(stddevs)))
        .select(
            "lot_code",
            squared_norm(whitened).alias("pattern_score"),
            F.greatest(reconstruction_error, F.lit(0.0)).alias("residual_score"),
        )
    )
