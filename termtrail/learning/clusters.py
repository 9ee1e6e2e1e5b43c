"""Cluster documents by topic, using k-means in a latent semantic space."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtrail.functions.vectors import (
    mean_vector,
    squared_distance,
    unit_vector,
    vector_literals,
)
from termtrail.learning.semantic_space import (
    SPACE_SCHEMA,
    fit_space,
    build_text_term_entries,
    compute_text_vectors,
)
from termtrail.storage.folders import published
from termtrail.storage.scratch import cached, checkpoint

# Number of documents sampled, by lowest id hash, as candidates for the initial centroids.
INIT_CANDIDATES = 1000
MAX_ITERATIONS = 20
# Convergence threshold: stop iterating when no centroid moves further than this.
TOLERANCE = 0.01
# Round centroids so that they do not depend on floating-point summation order.
CENTROID_DECIMALS = 5


def _build_document_entries(docs: DataFrame) -> DataFrame:
    return build_text_term_entries(docs.withColumnRenamed("doc_id", "text_id"))


def _embed_documents(
    entries: DataFrame, space: DataFrame, dimensions: int
) -> DataFrame:
    """Embed each document as a unit vector, or a zero vector if it has no in-vocabulary terms."""
    vectors = compute_text_vectors(entries, space, dimensions)
    return vectors.select(
        F.col("text_id").alias("doc_id"), unit_vector("vector").alias("point")
    )


def _with_nearest_centroid(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    distances = F.transform(
        vector_literals(centroids), lambda c: squared_distance(c, "point")
    )
    nearest = F.array_position("distances", F.array_min("distances")) - 1
    return points.withColumn("distances", distances).withColumn(
        "cluster", nearest.cast("int")
    )


def _initialize_centroids(candidates: np.ndarray, num_clusters: int) -> np.ndarray:
    """Greedily select candidates to minimize the total squared distance to the nearest centroid."""
    distances = np.array(
        [((candidates - point) ** 2).sum(axis=1) for point in candidates]
    )
    selected = []
    min_distances = np.full(len(candidates), np.inf)
    while len(selected) < num_clusters and min_distances.sum() > 1e-6:
        selected.append(
            np.minimum(distances, min_distances).sum(axis=1).round(4).argmin()
        )
        min_distances = np.minimum(min_distances, distances[selected[-1]])
    return candidates[selected]


def _fit_centroids(points: DataFrame, num_clusters: int, seed: int) -> np.ndarray:
    """Run Lloyd's algorithm on all points and return the centroids by descending cluster size."""
    candidates = points.orderBy(F.xxhash64(F.lit(seed), "doc_id")).take(INIT_CANDIDATES)
    if not candidates:
        return np.zeros((1, 1))
    candidate_points = np.round([row.point for row in candidates], CENTROID_DECIMALS)
    centroids = _initialize_centroids(candidate_points, num_clusters)
    aggs = (
        F.count("*").alias("size"),
        mean_vector("point", centroids.shape[1]).alias("mean"),
    )
    for _ in range(MAX_ITERATIONS):
        stats = (
            _with_nearest_centroid(points, centroids)
            .groupBy("cluster")
            .agg(*aggs)
            .collect()
        )
        stats.sort(key=lambda row: (-row.size, row.cluster))
        previous_centroids = centroids[[row.cluster for row in stats]]
        centroids = np.round([row.mean for row in stats], CENTROID_DECIMALS)
        if np.linalg.norm(centroids - previous_centroids, axis=1).max() <= TOLERANCE:
            break
    return centroids


def fit_document_clusters(
    docs: DataFrame,
    model_path: str,
    num_clusters: int = 8,
    dimensions: int = 16,
    seed: int = 0,
) -> None:
    """Fit clusters on ``(doc_id, text)`` rows and publish the model to a new directory.

    Produces fewer than ``num_clusters`` clusters if the texts are too similar. The model does not
    depend on how the rows are partitioned.
    """
    spark = docs.sparkSession
    with published(spark, model_path) as staging_dir, cached(
        _build_document_entries(docs)
    ) as entries:
        fit_space(entries, dimensions, seed=seed).write.parquet(f"{staging_dir}/space")
        space = spark.read.schema(SPACE_SCHEMA).parquet(f"{staging_dir}/space")
        centroids = _fit_centroids(
            checkpoint(_embed_documents(entries, space, dimensions)), num_clusters, seed
        )
        model = spark.range(1, numPartitions=1).select(
            vector_literals(centroids).alias("centres")
        )
        model.write.parquet(f"{staging_dir}/centres")


def assign_clusters(docs: DataFrame, model_path: str) -> DataFrame:
    """Return ``(doc_id, cluster)`` from a saved model for each document with at least one term."""
    spark = docs.sparkSession
    space = spark.read.schema(SPACE_SCHEMA).parquet(f"{model_path}/space")
    centroids = np.array(spark.read.parquet(f"{model_path}/centres").first().centres)
    points = _embed_documents(
        _build_document_entries(docs), space, dimensions=centroids.shape[1]
    )
    return _with_nearest_centroid(points, centroids).select("doc_id", "cluster")
