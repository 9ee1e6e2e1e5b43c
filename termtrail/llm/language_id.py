"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as a normalised TF-IDF vector of hashed character n-grams. Training
examples are clustered per language so that each script or register gets its own centroid. A text is
assigned to the centroid with the highest cosine similarity, and rejected if it is too far from it.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtrail.llm.in_python import apply_row_udf
from termtrail.llm.rows import text_or_empty, temp_column_name
from termtrail.operators.joins import broadcast_if_small
from termtrail.storage.scratch import workspace

FEATURE_BITS = 16
FEATURES = 1 << FEATURE_BITS
MAX_NGRAM = 4
CLUSTERING_PASSES = 8
# Clusters below this fraction of a language's examples are treated as noise and dropped.
MIN_CLUSTER_SHARE = 0.05
# Chunk size, in characters, for counting n-grams in long texts.
SLICE_CHARS = 1 << 18
# Fibonacci hashing: 2^32 / golden ratio, an odd multiplier that mixes every bit into higher bits.
_MULTIPLIER = 0x9E3779B1


def _extract_letters() -> Column:
    """Replace all but letters and combining marks with spaces; null if the text has no letters."""
    text = F.make_valid_utf8(text_or_empty())
    return F.when(
        text.rlike(r"\p{L}"), F.regexp_replace(text, r"[^\p{L} \p{M}]+ ?", " ")
    )


def _count_ngrams(letters: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature indices and counts of a text's hashed character n-grams."""
    code_points = np.frombuffer(f" {letters.lower()} ".encode("utf-32-le"), np.uint32)
    is_letter = code_points != ord(" ")
    code_points = code_points[np.concatenate([[True], is_letter[1:] | is_letter[:-1]])]
    partial_counts = []
    for start in range(0, len(code_points), SLICE_CHARS):
        chunk = code_points[start : start + SLICE_CHARS + MAX_NGRAM - 1]
        hashes = chunk * _MULTIPLIER
        ngrams = [hashes[:SLICE_CHARS][chunk[:SLICE_CHARS] != ord(" ")]]
        for length in range(1, MAX_NGRAM):
            hashes = ((hashes ^ (hashes >> 15))[:-1] + chunk[length:]) * _MULTIPLIER
            ngrams.append(hashes[:SLICE_CHARS])
        partial_counts.append(
            np.unique(np.concatenate(ngrams) >> 32 - FEATURE_BITS, return_counts=True)
        )
    features, counts = partial_counts[0]
    if len(partial_counts) > 1:
        totals = sum(np.bincount(*part, minlength=FEATURES) for part in partial_counts)
        features = np.flatnonzero(totals)
        counts = totals[totals > 0]
    return features.astype(np.int32), counts.astype(np.int32)


@dataclass(frozen=True)
class LanguageModel:
    """Unit-length centroids (256 KiB each) and the statistics needed to score texts against them.

    Attributes:
        languages: Language label of each centroid.
        centroids: Matrix with one column per centroid and one row per feature.
        idf: Inverse document frequency of each feature.
        scatter: Length correction per centroid. A sample of ``n`` n-grams from the centroid has an
            expected cosine similarity of ``1 / sqrt(1 + scatter / n)`` with it.
    """

    languages: list
    centroids: np.ndarray
    idf: np.ndarray
    scatter: np.ndarray

    def nearest(self, letters: str | None) -> tuple[str, float, float]:
        """Return the language, cosine similarity and distance of a text's nearest centroid."""
        if letters is None or not self.languages:
            return "und", 0.0, 1.0
        features, counts = _count_ngrams(letters)
        vector = counts * self.idf[features]
        similarities = (
            vector @ self.centroids.take(features, axis=0) / np.sqrt(vector @ vector)
        )
        best = similarities.argmax()
        adjusted_score = similarities[best] * np.sqrt(
            1 + self.scatter[best] / counts.sum()
        )
        return (
            self.languages[best],
            min(float(similarities[best]), 1.0),
            max(1 - float(adjusted_score), 0.0),
        )


def _fit_language_centroids(
    idf: np.ndarray, n_clusters: int, examples: pa.Table
) -> pa.Table:
    """Run spherical k-means on the training examples of one language."""
    vectors = []
    for row in examples["hash"].to_numpy().argsort():
        features, counts = (
            examples[key][row].values.to_numpy() for key in ("features", "counts")
        )
        values = counts * idf[features]
        vectors.append((features, (values / np.linalg.norm(values)).astype(np.float32)))
    assignments = np.arange(len(vectors)) % n_clusters
    for _ in range(CLUSTERING_PASSES):
        sums = np.zeros((n_clusters, FEATURES))
        for cluster, (features, values) in zip(assignments, vectors):
            sums[cluster][features] += values
        cluster_sizes = np.bincount(assignments, minlength=n_clusters)
        centroids = sums[
            cluster_sizes >= min(MIN_CLUSTER_SHARE * len(vectors), cluster_sizes.max())
        ]
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
        assignments = [
            (centroids.take(features, 1) @ values).argmax()
            for features, values in vectors
        ]
    return pa.table(
        {
            "lang": examples["lang"][: len(centroids)],
            "centroid": [centroid.astype("<f4").tobytes() for centroid in centroids],
        }
    )


def train_language_model(
    labelled: DataFrame,
    examples_per_language: int = 2000,
    centroids_per_language: int = 3,
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns of a bounded sample of labelled rows.

    Each language's texts are hashed into ``examples_per_language`` buckets, and the text with the
    smallest hash in each bucket is used in full. This makes the model independent of ids and row
    order, and duplicates count once. Rows with no label or no letters are ignored. If no examples
    remain, the model is empty and always predicts ``und``. Model size scales with the number of
    languages, not the number of rows.
    """
    valid_docs = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    ).select(F.col("lang").cast("string"), "text", F.xxhash64("text").alias("hash"))
    buckets = valid_docs.groupBy("lang", F.pmod("hash", examples_per_language))
    sampled_keys = broadcast_if_small(
        buckets.agg(F.min("hash").alias("hash")).select("lang", "hash")
    )
    ngram_counts = apply_row_udf(
        _count_ngrams, "features array<int>, counts array<int>", _extract_letters()
    )
    with workspace(labelled.sparkSession) as materialize:
        examples = materialize(
            valid_docs.join(sampled_keys, ["lang", "hash"], "semi")
            .dropDuplicates(["lang", "hash"])
            .select("lang", "hash", ngram_counts.alias("ngrams"))
            .select("lang", "hash", "ngrams.*")
        )
        feature_counts = (
            examples.select(F.explode("features")).groupBy("col").count().toArrow()
        )
        doc_freqs = np.zeros(FEATURES)
        doc_freqs[feature_counts["col"].to_numpy()] = feature_counts["count"].to_numpy()
        idf = np.log((1 + examples.count()) / (1 + doc_freqs)) + 1

        def fit_centroids(table: pa.Table) -> pa.Table:
            return _fit_language_centroids(idf, centroids_per_language, table)

        centroid_rows = examples.groupBy("lang").applyInArrow(
            fit_centroids, "lang string, centroid binary"
        )
        centroid_rows = sorted(centroid_rows.collect())
    centroids = np.frombuffer(
        b"".join(row.centroid for row in centroid_rows), "<f4"
    ).reshape(-1, FEATURES)
    scatter = (centroids @ idf) * (centroids @ (1 / idf))
    return LanguageModel(
        [row.lang for row in centroid_rows], centroids.T.copy(), idf, scatter
    )


def _predict_language(model_fields, letters: str | None) -> tuple[str, float, float]:
    return LanguageModel(**model_fields.value).nearest(letters)


def _with_language_prediction(
    docs: DataFrame, model: LanguageModel, max_distance: float, output_col: str
) -> DataFrame:
    """Add the struct ``(lang_pred, score, distance, rejected)`` as ``output_col``."""
    predict = partial(
        _predict_language, docs.sparkSession.sparkContext.broadcast(vars(model))
    )
    schema = "lang_pred string, score double, distance double"
    prediction = F.col(output_col)
    is_unknown_language = (prediction["distance"] > max_distance) & F.lit(
        bool(model.languages)
    )
    is_rejected = is_unknown_language | ~text_or_empty().rlike(r"\p{L}")
    scored_docs = docs.withColumn(
        output_col, apply_row_udf(predict, schema, _extract_letters())
    )
    return scored_docs.withColumn(
        output_col, prediction.withField("rejected", is_rejected)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, max_distance: float = 0.6
) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``distance`` and ``rejected``, based only on the text.

    ``score`` is the cosine similarity, which is low for short texts even in a known language. To
    correct for this, ``distance`` (0 to 1) is the relative shortfall from the similarity expected
    of a true sample of that length. Texts beyond ``max_distance`` are rejected, but ``lang_pred``
    still holds the nearest language.

    Null texts and texts without letters are labelled ``und``, scored 0 and rejected. An empty model
    labels every text ``und`` but rejects only those two cases. Ties go to the smallest label.
    """
    temp_col = temp_column_name()
    fields = ("lang_pred", "score", "distance", "rejected")
    scored_docs = _with_language_prediction(docs, model, max_distance, temp_col)
    return scored_docs.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def drop_rejected(
    docs: DataFrame, model: LanguageModel, max_distance: float = 0.6
) -> DataFrame:
    """Drop the rows that ``identify_languages`` rejects, leaving all columns unchanged."""
    temp_col = temp_column_name()
    return (
        _with_language_prediction(docs, model, max_distance, temp_col)
        .filter(~F.col(temp_col)["rejected"])
        .drop(temp_col)
    )
