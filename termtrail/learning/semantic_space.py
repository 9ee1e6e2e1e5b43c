"""Latent semantic analysis: embed terms and texts so that similar usage gives nearby vectors.

The space is spanned by the leading singular vectors of the TF-IDF matrix, found by randomized
subspace iteration (Halko et al., "Finding Structure with Randomness", 2011). The matrix is a table
of *entries* and the space is a table with one row per term, so each matrix product is a join and an
aggregation. Entries stay partitioned into blocks of texts, so a term's vector is shuffled once per
block, not once per entry. Only a ``dimensions x dimensions`` Gram matrix is collected to the
driver.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtrail.functions.vectors import as_matrix, as_vectors, divided, weighted_sum
from termtrail.operators.joins import partition_texts_into_blocks, join_lookup_by_block
from termtrail.operators.terms import term_counts
from termtrail.storage.scratch import checkpoint

SPACE_SCHEMA = "term_key long, texts long, idf double, direction array<float>"


def build_text_term_entries(texts: DataFrame) -> DataFrame:
    """Convert ``(text_id, text)`` rows to sparse matrix entries, partitioned by block.

    Returns ``(block, text_id, term, term_key, weight)``.
    """
    key = F.xxhash64("term").alias("term_key")
    weight = (1 + F.log("tf")).alias("weight")
    return term_counts(partition_texts_into_blocks(texts, "text_id")).select(
        "block", "text_id", "term", key, weight
    )


def random_projection_vector(key: str, dimensions: int, seed: int = 0) -> Column:
    """Return a pseudo-random vector determined by the key and seed, with components in [-1, 1]."""
    axes = F.sequence(F.lit(1), F.lit(dimensions))
    return F.transform(axes, lambda axis: F.xxhash64(F.lit(seed), key, axis) / 2.0**63)


def _gram_matrix(vectors: DataFrame, dimensions: int) -> np.ndarray:
    def compute_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = as_matrix(batch["vector"])
            cells = (matrix.T @ matrix).ravel()
            yield pa.record_batch({"cell": np.arange(len(cells)), "value": cells})

    partial_grams = vectors.select("vector").mapInArrow(
        compute_partials, "cell long, value double"
    )
    gram = np.zeros(dimensions**2)
    for cell, value in partial_grams.groupBy("cell").sum("value").collect():
        gram[cell] = value
    return gram.reshape(dimensions, dimensions)


def _orthonormalize(term_vectors: DataFrame, dimensions: int) -> DataFrame:
    """Replace ``vector`` with a ``direction`` in a nearly orthonormal basis of the same span."""
    eigvals, eigvecs = np.linalg.eigh(_gram_matrix(term_vectors, dimensions))
    is_nonzero = eigvals > 1e-9 * eigvals[-1]
    # Weak components are mostly noise, so weight each by the fourth root of its singular value.
    scales = (eigvals[is_nonzero] / eigvals[-1]) ** 0.125 / np.sqrt(eigvals[is_nonzero])
    # Rotating back by the same eigenvectors makes the result independent of their arbitrary signs.
    transform = eigvecs[:, is_nonzero] * scales @ eigvecs[:, is_nonzero].T

    @F.arrow_udf("array<float>")
    def change_basis(vectors: pa.Array) -> pa.Array:
        return as_vectors((as_matrix(vectors) @ transform).astype(np.float32))

    return term_vectors.withColumn("direction", change_basis("vector")).drop("vector")


def fit_space(
    entries: DataFrame,
    dimensions: int,
    min_doc_freq: int = 2,
    passes: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Fit a semantic space on the terms that occur in at least ``min_doc_freq`` texts.

    The result follows ``SPACE_SCHEMA``. Persist ``entries`` before calling.
    """
    idf = F.log(
        (entries.select("block", "text_id").distinct().count() + 1) / F.col("texts")
    )

    def filter_and_add_idf(terms: DataFrame) -> DataFrame:
        return terms.filter(F.col("texts") >= min_doc_freq).withColumn("idf", idf)

    terms = filter_and_add_idf(
        entries.groupBy("term_key").agg(F.count("*").alias("texts"))
    )
    initial_vector = random_projection_vector("term_key", dimensions, seed).cast(
        "array<float>"
    )
    space = terms.withColumn("direction", initial_vector)
    for _ in range(passes):
        text_vectors = compute_text_vectors(entries, space, dimensions)
        term_vectors = compute_term_vectors(
            entries, text_vectors, "term_key", dimensions
        )
        weighted = filter_and_add_idf(term_vectors).withColumn(
            "vector", divided("vector", 1 / F.col("idf"))
        )
        space = _orthonormalize(checkpoint(weighted), dimensions)
    return space


def compute_text_vectors(
    entries: DataFrame, space: DataFrame, dimensions: int
) -> DataFrame:
    """Return ``(block, text_id, vector)`` for each text, ignoring out-of-vocabulary terms.

    Dividing by the squared TF-IDF norm gives long and short texts equal weight in
    ``compute_term_vectors``.
    """
    return (
        join_lookup_by_block(entries, space.drop("texts"), "term_key", how="left")
        .withColumn("tfidf", F.col("weight") * F.col("idf"))
        .groupBy("block", "text_id")
        .agg(
            weighted_sum("direction", "tfidf", dimensions).alias("vector"),
            F.sum(F.pow("tfidf", 2)).alias("square"),
        )
        .select("block", "text_id", divided("vector", F.col("square")).alias("vector"))
    )


def compute_term_vectors(
    entries: DataFrame, text_vectors: DataFrame, term_col: str, dimensions: int
) -> DataFrame:
    """Compute each term's vector as the weighted sum of the vectors of the texts containing it.

    Returns ``term_col``, the number of ``texts`` containing the term, and its ``vector``.
    """
    joined = entries.join(text_vectors.hint("shuffle_hash"), ["block", "text_id"])
    return joined.groupBy(term_col).agg(
        F.count("*").alias("texts"),
        weighted_sum("vector", "weight", dimensions).alias("vector"),
    )
