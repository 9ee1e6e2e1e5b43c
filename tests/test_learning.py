"""Tests that evaluate the trained models on held-out labels and links."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from termtrail.learning import classifier, clusters
from termtrail.learning.neighbours import find_term_neighbours
from termtrail.learning.topic_model import fit_topic_model
from termtrail.operators.clicks import count_clicks
from termtrail.sources.tables import read_table
from tests import brute_force
from tests.support import assert_rows, load, rows, settings

TOPIC_PREFIXES = "абвгдежз"


def generate_topic_texts(count: int, seed: int) -> list[tuple[int, str]]:
    """Generate texts where text ``n`` has stop words and terms prefixed for topic ``n % 8``."""
    rng = random.Random(seed)
    suffixes = "abcdefghijkl"
    return [
        (
            n,
            "the of "
            + " ".join(
                TOPIC_PREFIXES[n % 8] + suffix for suffix in rng.choices(suffixes, k=15)
            ),
        )
        for n in range(count)
    ]


def purity_gain(pairs: list[tuple]) -> float:
    """Return the purity of ``(group, label)`` pairs minus the majority-class baseline."""
    groups = brute_force.nest_counts(Counter(pairs))
    majority_count = max(Counter(label for _, label in pairs).values())
    return (
        sum(max(labels.values()) for labels in groups.values()) - majority_count
    ) / len(pairs)


@pytest.mark.parametrize("held_out, predicted", [(False, "y"), (True, None)])
def test_classifier_without_features_or_training_examples(
    spark, tmp_path, held_out, predicted
):
    counts = spark.createDataFrame([(host, "42") for host in "abcd"], ["host", "query"])
    label_rows = [(host, topic, held_out) for host, topic in zip("abc", "xyy")]
    labels = spark.createDataFrame(label_rows, ["host", "topic", "held_out"])
    classifier.classify_hosts(counts, labels, f"{tmp_path}/out")
    predictions = spark.read.parquet(f"{tmp_path}/out/predictions").drop("role")
    assert rows(predictions) == [(host, predicted) for host in "abcd"]


def test_classifier_with_high_cardinality_topics(spark, tmp_path):
    word = F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")
    labelled = spark.range(1200).select(
        word.alias("host"), word.alias("query"), word.alias("topic")
    )
    counts = labelled.union(labelled.withColumn("host", F.upper("host")))
    labels = labelled.withColumn("held_out", F.lit(False))
    classifier.classify_hosts(counts, labels, f"{tmp_path}/out")
    actual = rows(spark.read.parquet(f"{tmp_path}/out/predictions"))
    assert len(actual) == 2400 and all(
        host.lower() == predicted for host, _, predicted in actual
    )


def test_classifier_can_predict_topic_sharing_no_terms_with_host(spark, tmp_path):
    # "large" has the highest prior, and "terse" the highest likelihood for an unseen term.
    topics = {"large": (60, 0.05), "terse": (30, 0.01), "chatty": (30, 1.0)}
    train_rows = [
        (f"{t}{n}", t, weight, t)
        for t, (size, weight) in topics.items()
        for n in range(size)
    ]
    train_rows += [("s", "rare", 0.1, "small"), ("s", "small", 9.0, "small")]
    test_rows = [
        ("once", "rare", 0.2, None),
        ("often", "rare", 3.0, None),
        ("sure", "small", 9.0, None),
    ]
    df = spark.createDataFrame(
        train_rows + test_rows, ["host", "term", "weight", "topic"]
    )
    features = df.drop("topic")
    examples = df.select("host", "topic").dropna().distinct()
    classifier.fit_topic_classifier(features, examples, f"{tmp_path}/model")
    hosts = df.filter("topic IS NULL").select("host")
    actual = classifier.predict_topics(hosts, features, f"{tmp_path}/model")
    assert dict(rows(actual)) == {"once": "large", "often": "terse", "sure": "small"}


def test_saved_model_assigns_clusters_to_new_documents(spark, tmp_path):
    train_docs = spark.createDataFrame(
        generate_topic_texts(240, seed=1), ["doc_id", "text"]
    )
    test_docs = spark.createDataFrame(
        generate_topic_texts(240, seed=2), ["doc_id", "text"]
    )
    clusters.fit_document_clusters(train_docs, f"{tmp_path}/model")
    assignments = rows(clusters.assign_clusters(test_docs, f"{tmp_path}/model"))
    assert len(assignments) == 240
    assert (
        purity_gain([(cluster, doc_id % 8) for doc_id, cluster in assignments]) >= 0.7
    )


def test_topic_model_recovers_synthetic_topics(spark):
    texts = [*generate_topic_texts(400, 3), (400, "the unheard"), (401, None)]
    model = fit_topic_model(spark.createDataFrame(texts, ["doc_id", "text"]))
    mixtures = defaultdict(list)
    for doc_id, _, share, top_terms in rows(model.labelled_mixtures()):
        mixtures[doc_id].append((share, top_terms))
    assert len(mixtures) == 401
    assert all(
        sum(share for share, _ in mix) == pytest.approx(1) for mix in mixtures.values()
    )
    matches = [
        any(term[0] == TOPIC_PREFIXES[n % 8] for term in max(mix)[1])
        for n, mix in mixtures.items()
    ]
    assert np.mean(matches) >= 0.85


def test_topic_mixture_is_uniform_when_vocabulary_is_empty(spark):
    model = fit_topic_model(
        spark.createDataFrame([(1, "alone")], ["doc_id", "text"]), 2, passes=1
    )
    assert_rows(model.labelled_mixtures(), [(1, 0, 0.5, []), (1, 1, 0.5, [])])


def test_neighbours_share_a_topic_even_for_query_only_terms(spark):
    docs = spark.createDataFrame(
        [*generate_topic_texts(240, 4), (-1, None), (-2, "")], ["doc_id", "text"]
    )
    clicks = spark.createDataFrame(
        [(f"{prefix}new {prefix}a",) for prefix in TOPIC_PREFIXES] + [("",)], ["query"]
    )
    actual = [
        row
        for row in rows(find_term_neighbours(docs, clicks))
        if row[0][0] in TOPIC_PREFIXES
    ]
    assert len(actual) == 8 * 13 * 5
    assert all(
        term[0] == neighbour[0] and term != neighbour
        for term, _, neighbour, _ in actual
    )


def make_vectors_df(spark, vectors: np.ndarray):
    vector_rows = [
        (str(index), vector) for index, vector in enumerate(vectors.tolist())
    ]
    return spark.createDataFrame(vector_rows, ["name", "vector"])
