"""Classify hosts by topic from their query terms, using multinomial naive Bayes.

The model is a table with one row per observed term-topic pair rather than an in-memory matrix, so
it scales to any number of terms and topics. ``counts`` is the output of ``count_clicks``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtrail.operators.joins import broadcast_if_small, join_skewed
from termtrail.operators.labels import assign_label_split, get_training_labels
from termtrail.operators.ranking import first_per_group, score_rank_order
from termtrail.operators.terms import distinct_terms
from termtrail.storage.folders import published
from termtrail.storage.scratch import checkpoint


def compute_host_term_weights(counts: DataFrame) -> DataFrame:
    """Return ``(host, term, weight)``, log-scaled so that large hosts do not dominate a topic."""
    host_terms = distinct_terms(counts.select("host", "query"), "query")
    return host_terms.groupBy("host", "term").agg(F.log1p(F.count("*")).alias("weight"))


def _join_lookup(weights: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Skew-join host term weights to a lookup table with few rows per ``host`` or ``term``."""
    lookup_with_counts = lookup.join(weights.groupBy(key).count(), key)
    return join_skewed(
        weights,
        lookup_with_counts,
        key,
        rows="count",
        deal_by="term" if key == "host" else "host",
    )


def fit_topic_classifier(
    weights: DataFrame, labels: DataFrame, model_path: str, smoothing: float = 0.1
) -> None:
    """Train on host term ``weights`` and ``(host, topic)`` labels, then publish the model.

    The ``topics`` table holds each topic's log ``prior`` and the log likelihood of an ``unseen``
    term. The ``words`` table holds the ``gain`` over ``unseen`` for each observed term-topic pair.
    """
    term_topic_weights = checkpoint(
        _join_lookup(weights, labels, "host")
        .groupBy("term", "topic")
        .agg(F.sum("weight").alias("seen"))
    )
    vocab_size = F.greatest(
        term_topic_weights.select(F.count_distinct("term")).scalar(), F.lit(1)
    )
    totals = term_topic_weights.groupBy("topic").agg(F.sum("seen").alias("total"))
    unseen_log_prob = F.log(
        smoothing / (F.zeroifnull("total") + smoothing * vocab_size)
    )
    topics = labels.groupBy("topic").count().join(totals, "topic", "left")
    gain = F.log1p(F.col("seen") / smoothing)
    with published(weights.sparkSession, model_path) as staging_dir:
        summary = topics.select(
            "topic", F.log("count").alias("prior"), unseen_log_prob.alias("unseen")
        )
        summary.write.parquet(f"{staging_dir}/topics")
        term_topic_weights.select("term", "topic", gain.alias("gain")).write.parquet(
            f"{staging_dir}/words"
        )


def predict_topics(hosts: DataFrame, weights: DataFrame, model_path: str) -> DataFrame:
    """Add a ``predicted`` column with each host's most likely topic.

    Hosts with no in-vocabulary terms fall back to the most frequent topic.
    """
    spark = hosts.sparkSession
    topics, gains = (
        spark.read.parquet(f"{model_path}/{name}") for name in ("topics", "words")
    )
    # Add a null-topic row per term so the aggregation also sums each host's in-vocabulary weight.
    null_topic_rows = gains.select("term", F.lit(None), F.lit(1.0)).distinct()
    host_gains = checkpoint(
        _join_lookup(weights, gains.union(null_topic_rows), "term")
        .groupBy("host", "topic")
        .agg(F.sum(F.col("weight") * F.col("gain")).alias("gain"))
    )
    host_totals = host_gains.filter(F.col("topic").isNull()).select(
        "host", F.col("gain").alias("known")
    )
    # A topic with no gain can still score highest, but only if it has the highest ``unseen`` among
    # topics with the same prior. For n training examples there are fewer than sqrt(2n) such topics.
    best_per_prior = first_per_group(
        topics, ["prior"], [score_rank_order("unseen"), "topic"]
    )
    baselines = host_totals.crossJoin(broadcast_if_small(best_per_prior)).withColumn(
        "gain", F.lit(0.0)
    )
    scores = (
        host_gains.join(broadcast_if_small(topics), "topic")
        .join(host_totals, "host")
        .unionByName(baselines)
        .withColumn(
            "score", F.col("prior") + F.col("known") * F.col("unseen") + F.col("gain")
        )
    )
    best = first_per_group(scores, ["host"], [score_rank_order("score"), "topic"])
    most_frequent_topic = (
        topics.orderBy(F.desc("prior"), "topic").limit(1).select("topic").scalar()
    )
    predictions = hosts.join(
        best.select("host", F.col("topic").alias("predicted")), "host", "left"
    )
    return predictions.withColumn(
        "predicted", F.coalesce("predicted", most_frequent_topic)
    )


def classify_hosts(counts: DataFrame, labels: DataFrame, output_path: str) -> None:
    """Train on the training split of the directory labels and evaluate on the held-out split.

    Creates ``output_path`` with the ``model``, the saved model's ``predictions``
    ``(host, role, predicted)`` for all clicked hosts, and a one-row ``report`` of test accuracy.
    """
    counts = checkpoint(counts.select("host", "query"))
    weights = checkpoint(compute_host_term_weights(counts))
    hosts = checkpoint(counts.select("host").distinct().join(labels, "host", "left"))
    with published(counts.sparkSession, output_path) as staging_dir:
        fit_topic_classifier(
            weights, get_training_labels(hosts), f"{staging_dir}/model"
        )
        classified = checkpoint(predict_topics(hosts, weights, f"{staging_dir}/model"))
        predictions = classified.select(
            "host", assign_label_split().alias("role"), "predicted"
        )
        predictions.write.parquet(f"{staging_dir}/predictions")

        is_correct = F.col("predicted").eqNullSafe(F.col("topic")).cast("int")
        report = classified.filter(assign_label_split() == "test").select(
            F.count("*").alias("test_hosts"), F.avg(is_correct).alias("accuracy")
        )
        report.write.parquet(f"{staging_dir}/report")
