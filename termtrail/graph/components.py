"""Connected components (markets) of the click graph."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtrail.operators.joins import join_skewed, prepare_lookup
from termtrail.storage.scratch import checkpoint, materialize_parquet


def _random_priority(node_col: str, seed: int) -> Column:
    """Hash a node to its pseudo-random priority for one iteration."""
    return F.xxhash64(F.lit(seed), node_col)


def find_local_roots(size: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Map each node index in ``range(size)`` to the smallest index in its connected component."""
    roots = np.arange(size)
    while (roots[src] != roots[dst]).any():
        low, high = np.sort([roots[src], roots[dst]], axis=0)
        np.minimum.at(roots, high, low)
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _contract_batches_to_stars(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace each batch of edges with bidirectional star graphs that preserve connectivity."""
    for batch in batches:
        endpoints = pa.concat_arrays(batch.columns[:2]).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        priorities = np.empty(len(endpoints.dictionary), np.int64)
        priorities[codes] = pa.concat_arrays(batch.columns[2:])
        order = priorities.argsort()
        nodes = endpoints.dictionary.take(order)
        roots = nodes.take(
            find_local_roots(len(nodes), *order.argsort()[codes].reshape(2, -1))
        )
        yield pa.record_batch({"node": nodes, "other": roots})
        yield pa.record_batch({"node": roots, "other": nodes})


def _select_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Set each node's ``label`` to the neighbour (or itself) with the smallest priority value."""
    current, neighbour = (
        F.struct(_random_priority(col, seed).alias("lot"), F.col(col).alias("label"))
        for col in edges.columns
    )
    label = F.least(current, F.min(neighbour))["label"]
    return edges.groupBy("node").agg(label.alias("label"), F.count("*").alias("degree"))


def label_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, label)`` for undirected edges ``(node, other)``, one label per component.

    Uses randomized contraction: nodes merge into a random neighbour until no edges remain. The
    graph shrinks by a constant factor per iteration, so even a long chain takes O(log n) iterations
    (Bögeholz et al., "In-database Connected Component Analysis", 2020). Before each iteration,
    every task applies path compression to its local edges, like a map-side combiner.
    """
    not_self_loop = F.col("node") != F.col("other")
    edges, merges = edges.filter(not_self_loop), []
    while not edges.isEmpty():
        seed = len(merges)
        prioritized = edges.select(
            "node",
            "other",
            _random_priority("node", seed),
            _random_priority("other", seed),
        )
        edges = checkpoint(
            prioritized.mapInArrow(_contract_batches_to_stars, edges.schema).filter(
                not_self_loop
            )
        )
        targets, join = prepare_lookup(
            _select_merge_targets(edges, seed), "node", rows="degree"
        )
        merges.append((targets, join))
        # Relabel both endpoints: each round relabels one and reverses the edge.
        for _ in range(2):
            edges = (
                join(edges, targets, by="other")
                .select("other", "label")
                .toDF("node", "other")
            )
        edges = materialize_parquet(
            edges.filter(F.col("node") < F.col("other")).distinct()
        )

    # Unwind the merges in reverse order: each node inherits the label of its merge target.
    labels = edges.toDF("node", "label").limit(0)
    for targets, join in reversed(merges):
        members = targets.select(
            F.col("node").alias("member"), F.col("label").alias("node")
        )
        labels = join(members, labels, by="member", how="left").select(
            F.col("member").alias("node"), F.coalesce("label", "node").alias("label")
        )
    return labels


def compute_host_components(links: DataFrame) -> DataFrame:
    """Return each host's ``component`` with the component's ``hosts`` and ``queries`` counts.

    A component is identified by its smallest host. Linking each of a query's hosts to the smallest
    one gives the same connectivity as linking all pairs. Queries then only need to be counted.
    """
    links = checkpoint(links.select("host", "query"))
    queries = links.groupBy("query").agg(
        F.min("host").alias("first"), F.count("*").alias("hosts")
    )
    host_edges = checkpoint(
        join_skewed(links, queries, "query", rows="hosts", deal_by="host")
        .groupBy(F.col("host").alias("node"), F.col("first").alias("other"))
        .agg(F.count_if(F.col("host") == F.col("first")).alias("own_queries"))
    )
    hosts = checkpoint(
        host_edges.groupBy("node")
        .agg(F.sum("own_queries").alias("own_queries"))
        .join(
            label_connected_components(host_edges.select("node", "other")),
            "node",
            "left",
        )
        .withColumn("label", F.coalesce("label", "node"))
    )
    components = hosts.groupBy("label").agg(
        F.min("node").alias("component"),
        F.count("*").alias("hosts"),
        F.sum("own_queries").alias("queries"),
    )
    members = join_skewed(hosts, components, "label", rows="hosts", deal_by="node")
    return members.select(F.col("node").alias("host"), "component", "hosts", "queries")
