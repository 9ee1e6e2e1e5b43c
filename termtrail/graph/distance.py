"""Shortest-path distances from a set of source queries to hosts."""

import itertools
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtrail.graph.click_graph import OTHER_SIDE, ClickGraph
from termtrail.storage.scratch import checkpoint, checkpoint_with_metrics


def compute_host_distances(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``(host, hops, query_id)`` for each host's nearest ``(query_id, query)`` source.

    Ties are broken by smallest id, and unreachable hosts get nulls. Uses breadth-first search with
    no depth limit. Edges are undirected, so a frontier can only revisit nodes in the previous
    frontier, and there is no need to track the full visited set.
    """

    def select_nearest_source(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy(side).agg(F.min("query_id").alias("query_id"))

    def expand_frontier(
        side: str, frontier: DataFrame, previous_frontier: DataFrame
    ) -> DataFrame:
        neighbours = select_nearest_source(
            graph.links_from(side, frontier), OTHER_SIDE[side]
        )
        return neighbours.join(
            previous_frontier.hint("merge"), OTHER_SIDE[side], "left_anti"
        )

    with ClickGraph(links) as graph:
        all_hosts = graph.links.select("host").distinct()
        queries, hosts, levels = (
            select_nearest_source(sources, "query"),
            all_hosts.limit(0),
            [],
        )
        for hops in itertools.count(1, 2):
            hosts, (num_hosts,) = checkpoint_with_metrics(
                expand_frontier("query", queries, hosts), F.count("*")
            )
            levels.append(hosts.select("host", F.lit(hops).alias("hops"), "query_id"))
            if not num_hosts:
                break
            queries = checkpoint(expand_frontier("host", hosts, queries))
    return all_hosts.join(reduce(DataFrame.union, levels), "host", "left")
