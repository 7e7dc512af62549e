"""Clustering of station series by the timing of their seasonal cycle."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonalis.operators.seasons import seasonal_shapes
from zonalis.scale.scratch import checkpoint

# Iteration limit. A fit that reaches it is treated as non-convergent and fails the job.
RUNAWAY_ITERATIONS = 2_000


def cluster_seasonal_shapes(
    observations: DataFrame, n_clusters: int = 6, seed: int = 0
) -> DataFrame:
    """Run k-means on the unit-length shapes and return ``(gas, site, n_years, peak_month, cluster)``."""
    shapes = checkpoint(seasonal_shapes(observations))
    # MLlib cannot fit a model that ends up with fewer than two centroids.
    if shapes.select("shape").distinct().limit(2).count() < 2:
        return shapes.withColumn("cluster", F.lit(0)).drop("shape")
    vectors = shapes.withColumn("shape", array_to_vector("shape"))
    kmeans = KMeans(
        featuresCol="shape", predictionCol="cluster", k=n_clusters, seed=seed
    )
    model = kmeans.setMaxIter(RUNAWAY_ITERATIONS).setTol(5e-3).fit(vectors)
    if model.summary.numIter >= RUNAWAY_ITERATIONS:
        raise RuntimeError("the clusters of seasonal shapes do not settle")
    return model.transform(vectors).drop("shape")
