"""Bipartite graph of hosts and queries, partitioned and cached for iterative algorithms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtrail.operators.joins import SaltedJoin
from termtrail.storage.scratch import checkpoint

OTHER_SIDE = {"host": "query", "query": "host"}


class ClickGraph:
    """Edge list ``(host, query, clicks)``, cached twice: partitioned by host and by query.

    Each iteration joins node values to the edges without reshuffling the edges. High-degree nodes
    on either side are salted to reduce skew. Lost cache blocks are recomputed from a checkpoint.
    Use the graph as a context manager, and materialize results before exiting it.
    """

    def __init__(self, links: DataFrame):
        self.links = checkpoint(links)
        self._lanes = {}
        self._by_side = {}
        for side, other_side in OTHER_SIDE.items():
            salted_join = SaltedJoin(
                self.links.groupBy(side).count(), side, rows="count"
            )
            salted_links = salted_join.deal(self.links, by=other_side).repartition(
                *salted_join.columns
            )
            self._lanes[side] = salted_join
            self._by_side[side] = salted_links.sortWithinPartitions(
                *salted_join.columns
            ).persist()

    def __enter__(self) -> "ClickGraph":
        return self

    def __exit__(self, *_) -> None:
        for links in self._by_side.values():
            links.unpersist()

    def links_from(self, side: str, nodes: DataFrame, how: str = "inner") -> DataFrame:
        """Join the edges to ``nodes`` on the ``side`` column; ``how="left"`` keeps all edges."""
        return self._lanes[side].match(self._by_side[side], nodes.hint("merge"), how)

    def average(self, side: str, nodes: DataFrame) -> DataFrame:
        """Compute the click-weighted mean of neighbour values for each node opposite ``side``.

        Every column of ``nodes`` except the join key is averaged. Missing nodes count as 0.
        """
        clicks = F.col("clicks")
        means = (
            (F.zeroifnull(F.sum(clicks * F.col(value_col))) / F.sum(clicks)).alias(
                value_col
            )
            for value_col in nodes.columns
            if value_col != side
        )
        return (
            self.links_from(side, nodes, "left").groupBy(OTHER_SIDE[side]).agg(*means)
        )
