"""Tests comparing the graph algorithms with plain Python reference implementations."""

from collections import defaultdict

import numpy as np
import pytest

from termtrail.graph import propagation
from termtrail.graph.components import compute_host_components
from termtrail.graph.distance import compute_host_distances
from termtrail.graph.host_rank import compute_host_rank
from termtrail.plans import graph
from tests import brute_force
from tests.support import assert_rows, load, rows

LINK_SCHEMA = "host string, query string, clicks long"


def load_links(data_dir: str, min_clicks: int = 1) -> dict:
    return brute_force.links(load(data_dir, "search_clicks"), min_clicks)


def build_adjacency(links: dict) -> dict:
    adjacency = defaultdict(set)
    for host, query in links:
        adjacency["host", host].add(("query", query))
        adjacency["query", query].add(("host", host))
    return adjacency


def compute_hop_distances(source: tuple, adjacency: dict) -> dict:
    hops, queue = {source: 0}, [source]
    for node in queue:
        for neighbor in adjacency.get(node, set()) - hops.keys():
            hops[neighbor] = hops[node] + 1
            queue.append(neighbor)
    return hops


def build_click_matrix(links: dict) -> tuple[list, list, np.ndarray]:
    hosts, queries = (dict.fromkeys(names) for names in zip(*links))
    host_index, query_index = (
        {name: n for n, name in enumerate(names)} for names in (hosts, queries)
    )
    matrix = np.zeros((len(hosts), len(queries)))
    for (host, query), clicks in links.items():
        matrix[host_index[host], query_index[query]] = clicks
    return list(hosts), list(queries), matrix


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)


def make_chain_graph(spark, length: int):
    """Build a chain linking host ``n`` to queries ``n`` and ``n + 1``; host and query names overlap."""
    links = [
        (f"{n:04d}", f"{n + step:04d}", 1) for n in range(length) for step in (0, 1)
    ]
    return spark.createDataFrame([*links, ("apart", "alone", 1)], LINK_SCHEMA)


def test_components(spark, data_dir):
    adjacency = build_adjacency(load_links(data_dir, 3))
    expected = {}
    for node in adjacency:
        if node[0] == "host" and node[1] not in expected:
            members = compute_hop_distances(node, adjacency)
            hosts = [name for node_type, name in members if node_type == "host"]
            summary = (
                min(hosts, key=str.encode),
                len(hosts),
                len(members) - len(hosts),
            )
            expected |= {host: (host, *summary) for host in hosts}
    assert_rows(graph.click_graph_components(spark, data_dir), expected.values())


def test_long_chain_forms_single_component(spark, as_if_large):
    hosts_df = compute_host_components(make_chain_graph(spark, 1500))
    components_df = hosts_df.groupBy("component", "hosts", "queries").count()
    assert rows(components_df) == [("0000", 1500, 1501, 1500), ("apart", 1, 1, 1)]


def test_distances(spark, data_dir):
    links = load_links(data_dir, 2)
    adjacency = build_adjacency(links)
    distances_by_host = {host: [] for host, _ in links}
    for source in load(data_dir, "tracked_queries"):
        for (node_type, name), hops in compute_hop_distances(
            ("query", source.query), adjacency
        ).items():
            if node_type == "host":
                distances_by_host[name].append((hops, source.query_id))
    expected = [
        (host, *min(distances, default=(None, None)))
        for host, distances in distances_by_host.items()
    ]
    assert_rows(graph.click_graph_distance(spark, data_dir), expected)


def test_distances_on_chain_graph(spark):
    sources_df = spark.createDataFrame(
        [(8, "0000"), (3, "0015"), (9, "0015")], ["query_id", "query"]
    )
    expected = [(f"{n:04d}", *min((2 * n + 1, 8), (29 - 2 * n, 3))) for n in range(15)]
    assert_rows(
        compute_host_distances(make_chain_graph(spark, 15), sources_df),
        [*expected, ("apart", None, None)],
    )


def test_host_rank(spark, data_dir):
    hosts, _, clicks = build_click_matrix(load_links(data_dir))
    transition_matrix = normalize_rows(clicks) @ normalize_rows(clicks.T)
    teleport_vector = np.full(len(hosts), 0.15 / len(hosts))
    exact_scores = np.linalg.solve(
        np.eye(len(hosts)) - 0.85 * transition_matrix.T, teleport_vector
    )
    scores = dict(rows(graph.click_graph_host_rank(spark, data_dir)))
    assert scores == pytest.approx(dict(zip(hosts, exact_scores)), rel=0.01)
    assert sum(scores.values()) == pytest.approx(1)


def test_host_rank_raises_if_not_converged(spark):
    with pytest.raises(RuntimeError, match="did not converge"):
        skewed_links = [("a", "q", 99), ("b", "q", 1), ("b", "r", 50), ("c", "r", 1)]
        compute_host_rank(
            spark.createDataFrame(skewed_links, LINK_SCHEMA),
            tolerance=1e-12,
            max_passes=2,
        )


def test_topic_propagation(spark, data_dir):
    hosts, queries, clicks = build_click_matrix(load_links(data_dir))
    labels = load(data_dir, "host_labels")
    seed_labels = {
        label.host: label.topic
        for label in labels
        if label.topic and not label.held_out
    }
    topics = sorted(set(seed_labels.values()))
    host_weights = seed_weights = np.array(
        [[seed_labels.get(host) == t for t in topics] for host in hosts], float
    )
    for _ in range(5):
        query_weights = normalize_rows(clicks.T) @ host_weights
        host_weights = np.where(
            seed_weights.any(axis=1, keepdims=True),
            seed_weights,
            normalize_rows(clicks) @ query_weights,
        )
    top_topic_indices = query_weights.round(9).argmax(axis=1)
    expected = [
        (query, topics[topic_index], float(row[topic_index]))
        for query, row, topic_index in zip(queries, query_weights, top_topic_indices)
        if row.any()
    ]
    assert_rows(graph.topic_propagation(spark, data_dir), expected)


@pytest.mark.parametrize("topics_per_sweep", [propagation.TOPICS_PER_SWEEP, 1])
def test_weight_rounded_to_zero_ties_with_all_topics(
    spark, monkeypatch, topics_per_sweep
):
    monkeypatch.setattr(propagation, "TOPICS_PER_SWEEP", topics_per_sweep)
    links = [
        ("z", "faint", 1),
        ("big", "faint", 10**11),
        ("z", "plain", 1),
        ("x", "apart", 1),
    ]
    seed_labels_df = spark.createDataFrame(
        [("a", "arts"), ("z", "zoo")], ["host", "topic"]
    )
    result_df = propagation.propagate_topics(
        spark.createDataFrame(links, LINK_SCHEMA), seed_labels_df, 2
    )
    assert rows(result_df) == [("faint", "arts", 0.0), ("plain", "zoo", 1.0)]
