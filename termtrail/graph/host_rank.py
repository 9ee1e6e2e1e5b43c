"""PageRank-style host authority: the stationary distribution of a random walk on the click graph."""

import itertools
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtrail.graph.click_graph import ClickGraph
from termtrail.operators.joins import join_skewed
from termtrail.storage.scratch import checkpoint, checkpoint_with_metrics


def _chebyshev_weights(damping: float) -> Iterator[tuple[float, float]]:
    """Yield the weights of the previous step and the residual for each iteration's update.

    The host-query-host transition matrix has eigenvalues in [0, 1], so those of the linear system
    lie in [1 - damping, 1]. Chebyshev iteration is optimal for a known interval: with a damping of
    0.85, its convergence factor is 0.44 per iteration, versus 0.85 for plain power iteration.
    """
    centre, radius = 1 - damping / 2, damping / 2
    ratio = radius / centre
    yield 0.0, 1 / centre
    while True:
        next_ratio = 1 / (2 * centre / radius - ratio)
        yield next_ratio * ratio, 2 * next_ratio / radius
        ratio = next_ratio


def compute_host_rank(
    links: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.01,
    max_passes: int = 200,
) -> DataFrame:
    """Compute ``(host, score)`` from the output of ``count_links``. Scores sum to 1.

    With probability ``damping``, the random walk follows a click to one of the host's queries and
    another from there to a host. Otherwise it teleports to a random host. Iteration stops when no
    residual exceeds ``tolerance`` times a host's teleport mass, which guarantees that the relative
    error of every score is at most ``tolerance``.
    """
    with ClickGraph(_condense_graph(links)) as graph:
        # Masses have a mean of 1 rather than a sum of 1, so updates do not need the host count.
        hosts = graph.links.groupBy("host").agg(F.sum("clicks").alias("host_clicks"))
        hosts = hosts.withColumns({"mass": F.lit(1.0), "step": F.lit(0.0)})
        residual = F.col("target") - F.col("mass")
        for momentum, gain in itertools.islice(_chebyshev_weights(damping), max_passes):
            propagated, (max_residual, num_hosts) = checkpoint_with_metrics(
                _apply_walk_step(graph, hosts, damping),
                F.max(F.abs(residual)),
                F.count("*"),
            )
            if not num_hosts or max_residual <= tolerance * (1 - damping):
                return propagated.select(
                    "host", (F.col("target") / num_hosts).alias("score")
                )
            step = momentum * F.col("step") + gain * residual
            hosts = propagated.withColumns(
                {"mass": F.col("mass") + step, "step": step}
            ).drop("target")
    raise RuntimeError(f"host ranks did not converge in {max_passes} passes")


def _condense_graph(links: DataFrame) -> DataFrame:
    """Build a much smaller graph with the same transition probabilities, using ids for queries.

    Most queries link to a single host and act as self-loops, so they are merged into one per host.
    """
    links = checkpoint(links)
    multi_host_queries = (
        links.groupBy("query")
        .agg(F.count("*").alias("hosts"))
        .filter(F.col("hosts") > 1)
        .withColumn("number", F.monotonically_increasing_id())
    )
    # Hosts never contain a slash, so the prefixed query ids cannot collide with host names.
    node_id = F.coalesce(F.concat(F.lit("/"), F.hex("number")), "host")
    return (
        join_skewed(
            links, multi_host_queries, "query", rows="hosts", deal_by="host", how="left"
        )
        .groupBy("host", node_id.alias("query"))
        .agg(F.sum("clicks").alias("clicks"))
    )


def _apply_walk_step(graph: ClickGraph, hosts: DataFrame, damping: float) -> DataFrame:
    """Add a ``target`` column with each host's mass after one more random walk step."""
    mass_per_click = hosts.select(
        "host", (F.col("mass") / F.col("host_clicks")).alias("flow")
    )
    contributions = graph.links_from(
        "query", graph.average("host", mass_per_click)
    ).select("host", (F.col("flow") * F.col("clicks")).alias("inflow"))
    return (
        hosts.unionByName(contributions, allowMissingColumns=True)
        .groupBy("host")
        .agg(
            *(
                F.max(column).alias(column)
                for column in hosts.columns
                if column != "host"
            ),
            (1 - damping + damping * F.sum("inflow")).alias("target"),
        )
    )
