"""Click graph reports."""

from pyspark.sql import DataFrame, SparkSession

from termtrail.graph.components import compute_host_components
from termtrail.graph.distance import compute_host_distances
from termtrail.graph.host_rank import compute_host_rank
from termtrail.graph.propagation import propagate_topics
from termtrail.operators.clicks import count_links, filter_min_clicks
from termtrail.operators.labels import get_training_labels
from termtrail.sources.tables import read_clicks, read_table


def _read_links(spark: SparkSession, data_dir: str, min_clicks: int = 1) -> DataFrame:
    return filter_min_clicks(count_links(read_clicks(spark, data_dir)), min_clicks)


def click_graph_components(
    spark: SparkSession, data_dir: str, min_clicks: int = 3
) -> DataFrame:
    """Group hosts into connected components over query-host edges with at least ``min_clicks``."""
    return compute_host_components(_read_links(spark, data_dir, min_clicks))


def click_graph_host_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each host's authority with a random walk over queries and clicked hosts."""
    return compute_host_rank(_read_links(spark, data_dir))


def click_graph_distance(
    spark: SparkSession, data_dir: str, min_clicks: int = 2
) -> DataFrame:
    """Compute the shortest path length from each host to the nearest tracked query."""
    sources_df = read_table(spark, data_dir, "tracked_queries")
    return compute_host_distances(_read_links(spark, data_dir, min_clicks), sources_df)


def topic_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign topics to queries by label propagation from the hosts in the training set."""
    seed_labels_df = get_training_labels(read_table(spark, data_dir, "host_labels"))
    return propagate_topics(_read_links(spark, data_dir), seed_labels_df)
