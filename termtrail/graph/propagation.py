"""Topic label propagation from seed hosts to queries."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtrail.graph.click_graph import ClickGraph
from termtrail.operators.joins import broadcast_if_small, prepare_lookup
from termtrail.operators.ranking import SCORE_DECIMALS, with_row_numbers
from termtrail.storage.scratch import checkpoint

# Maximum number of topic weight columns per edge row. Additional topics run in separate batches.
TOPICS_PER_SWEEP = 64


def _propagate_topic_batch(
    graph: ClickGraph, seeds: DataFrame, numbers: range, passes: int
) -> DataFrame:
    """Propagate the topics whose ids are in ``numbers`` and return ``(query, best, reached)``."""
    weight_cols = {f"weight_{topic_id}": topic_id for topic_id in numbers}

    def get_seed_weight(topic_id: int) -> Column:
        return (F.col("number") == topic_id).cast("double")

    hosts = seeds.select(
        "host", *(get_seed_weight(n).alias(c) for c, n in weight_cols.items())
    )
    for _ in range(passes - 1):
        means = graph.average("query", graph.average("host", hosts))
        weights = (
            F.coalesce(get_seed_weight(n), c).alias(c) for c, n in weight_cols.items()
        )
        hosts = checkpoint(means.join(seeds, "host", "left").select("host", *weights))

    candidates = (
        F.struct(
            (-F.round(column, SCORE_DECIMALS)).alias("order"),
            F.lit(topic_id).cast("long").alias("number"),
            F.col(column).alias("score"),
        )
        for column, topic_id in weight_cols.items()
    )
    best_topic = F.array_min(F.array(*candidates))
    is_reached = F.array_max(F.array(*weight_cols)) > 0
    queries = graph.average("host", hosts)
    return checkpoint(
        queries.select("query", best_topic.alias("best"), is_reached.alias("reached"))
    )


def propagate_topics(links: DataFrame, seeds: DataFrame, passes: int = 5) -> DataFrame:
    """Return the top-scoring ``(query, topic, score)`` for each query reached by any topic.

    ``seeds`` has one ``(host, topic)`` row per seed host, whose weight for that topic is clamped
    to 1. Each iteration sets query weights to the click-weighted mean of their hosts' weights, then
    updates non-seed hosts from their queries in the same way. Weights are rounded for comparison,
    and ties are broken by smallest topic.
    """
    numbered_topics = with_row_numbers(
        seeds.groupBy("topic").count(), [], ["topic"], "number"
    )
    topics, join = prepare_lookup(numbered_topics, "topic", rows="count")
    topic_ids = range(1, topics.count() + 1)
    if not topic_ids:
        return links.sparkSession.createDataFrame(
            [], "query string, topic string, score double"
        )
    seeds = checkpoint(join(seeds, topics, by="host").select("host", "number"))
    with ClickGraph(links) as graph:
        batch_results = [
            _propagate_topic_batch(
                graph, seeds, topic_ids[start : start + TOPICS_PER_SWEEP], passes
            )
            for start in range(0, len(topic_ids), TOPICS_PER_SWEEP)
        ]
    return (
        reduce(DataFrame.unionByName, batch_results)
        .groupBy("query")
        .agg(F.min("best").alias("best"), F.bool_or("reached").alias("reached"))
        .filter("reached")
        .join(broadcast_if_small(topics), F.col("best.number") == F.col("number"))
        .select("query", "topic", "best.score")
    )
