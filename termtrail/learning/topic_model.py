"""Topic modelling with latent Dirichlet allocation (LDA)."""

import math
from typing import NamedTuple

from pyspark.ml.clustering import LDA
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from termtrail.functions.vectors import weighted_sum
from termtrail.operators.joins import (
    broadcast_if_small,
    partition_texts_into_blocks,
    join_by_block,
    join_lookup_by_block,
)
from termtrail.operators.ranking import score_rank_order, top_k
from termtrail.operators.terms import corpus_size, term_counts
from termtrail.session import task_count
from termtrail.storage.scratch import cached, checkpoint, checkpoint_with_metrics

# Each task returns a model-sized matrix on every iteration, so keep tasks large and avoid
# spreading a small corpus across all cores.
MIN_COUNTS_PER_TASK = 100_000
MAX_COUNTS_PER_TASK = 10_000_000


class TopicModelResult(NamedTuple):
    """Top terms ``(theme, rank, term, weight)`` and topic mixtures ``(doc_id, theme, share)``."""

    terms: DataFrame
    mixtures: DataFrame

    def labelled_mixtures(self) -> DataFrame:
        """Return the mixtures with each topic's ``leading_terms`` in rank order."""
        ranked_terms = F.sort_array(F.collect_list(F.struct("rank", "term")))["term"]
        labels = self.terms.groupBy("theme").agg(ranked_terms.alias("leading_terms"))
        labelled = self.mixtures.join(broadcast_if_small(labels), "theme", "left")
        terms = F.coalesce("leading_terms", F.array()).alias("leading_terms")
        return labelled.select(*self.mixtures.columns, terms)


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build an ML vector through its JSON form, the only way that avoids a Python call per row."""
    fields = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    schema = StructType([StructField("vector", VectorUDT())])
    return F.from_json(F.to_json(F.struct(fields.alias("vector"))), schema)["vector"]


def _get_top_terms(
    counts: DataFrame,
    vocabulary: DataFrame,
    mixtures: DataFrame,
    num_topics: int,
    k: int,
) -> DataFrame:
    """Return the ``k`` highest-weighted vocabulary terms for each topic.

    Each document's term counts are allocated to topics in proportion to its topic mixture.
    """
    topic_weights = weighted_sum("mix", "tf", num_topics).alias("weights")
    weighted = (
        join_by_block(counts, mixtures, "doc_id").groupBy("term").agg(topic_weights)
    )
    terms, (totals,) = checkpoint_with_metrics(
        weighted.join(vocabulary.hint("merge"), "term"),
        weighted_sum("weights", "1", num_topics),
    )
    normalized_weights = F.zip_with("weights", F.lit(totals), F.try_divide)
    weights = terms.select(
        "term", F.posexplode(normalized_weights).alias("theme", "weight")
    )
    top_terms = top_k(weights, ["theme"], [score_rank_order("weight"), "term"], k)
    return top_terms.select("theme", "rank", "term", "weight")


def fit_topic_model(
    docs: DataFrame,
    num_topics: int = 8,
    num_top_terms: int = 10,
    min_doc_freq: int = 5,
    max_doc_fraction: float = 0.25,
    num_features: int = 1 << 18,
    passes: int = 12,
    seed: int = 0,
) -> TopicModelResult:
    """Fit an LDA topic model on the term counts of ``(doc_id, text)`` rows.

    Terms in fewer than ``min_doc_freq`` or more than ``max_doc_fraction`` of the documents are
    excluded because they do little to distinguish topics. The rest are hashed into ``num_features``
    buckets, which bounds the model size regardless of vocabulary size. A document with no
    in-vocabulary terms gets the prior mixture.
    """
    with cached(
        term_counts(partition_texts_into_blocks(docs, "doc_id")).drop("doc_length")
    ) as counts:
        in_vocabulary = F.col("count").between(
            min_doc_freq, max_doc_fraction * corpus_size(docs)
        )
        bucket = F.when(in_vocabulary, F.pmod(F.xxhash64("term"), num_features)).alias(
            "slot"
        )
        terms, (num_entries,) = checkpoint_with_metrics(
            counts.groupBy("term").count().select("*", bucket),
            F.zeroifnull(F.sum("count")),
        )
        # Empty hash buckets would absorb prior probability mass, so index only the used ones. There
        # are at most ``num_features`` of them, which bounds the window and the broadcast.
        feature_index = (F.row_number().over(Window.orderBy("slot")) - 1).alias(
            "feature"
        )
        used_buckets, (vector_size,) = checkpoint_with_metrics(
            terms.select("slot").dropna().distinct().select("slot", feature_index),
            F.count("*"),
        )
        vocabulary = terms.join(F.broadcast(used_buckets), "slot").select(
            "term", "feature"
        )
        hashed_counts = join_lookup_by_block(counts, vocabulary, "term", how="left")
        # Each iteration waits for its last task, so a partial wave leaves cores idle every time.
        num_partitions = min(
            task_count(docs.sparkSession, num_entries, MAX_COUNTS_PER_TASK),
            max(math.ceil(num_entries / MIN_COUNTS_PER_TASK), 1),
        )
        entry = F.when(F.col("feature").isNotNull(), F.struct("feature", "tf"))
        vector = _sparse_vector(
            max(vector_size, 1), F.col("bag.feature"), F.col("bag.tf")
        )
        doc_vectors = checkpoint(
            hashed_counts.groupBy("block", "doc_id", "feature")
            .agg(F.sum("tf").alias("tf"))
            .groupBy("block", "doc_id")
            .agg(F.sort_array(F.collect_list(entry)).alias("bag"))
            .select("block", "doc_id", vector.alias("features"))
            .repartition(num_partitions, "doc_id")
            .sortWithinPartitions("doc_id")
        )
        uniform_mixture = F.array_repeat(F.lit(1 / num_topics), num_topics)
        mixtures = doc_vectors.select("block", "doc_id", uniform_mixture.alias("mix"))
        if not doc_vectors.isEmpty():
            # Each iteration uses the full corpus, so early iterations need no downweighting.
            lda = LDA(
                k=num_topics,
                maxIter=passes,
                subsamplingRate=1.0,
                learningOffset=0.01,
                seed=seed,
            )
            model = lda.fit(doc_vectors)
            prior = model.estimatedDocConcentration().toArray()
            mixture = F.when(F.array_max("mix") > 0, F.col("mix")).otherwise(
                F.lit(prior / prior.sum())
            )
            mixtures = checkpoint(
                model.transform(doc_vectors)
                .withColumn("mix", vector_to_array(F.col("topicDistribution")))
                .select("block", "doc_id", mixture.alias("mix"))
            )
        return TopicModelResult(
            terms=_get_top_terms(
                counts, vocabulary, mixtures, num_topics, num_top_terms
            ),
            mixtures=mixtures.select(
                "doc_id", F.posexplode("mix").alias("theme", "share")
            ),
        )
