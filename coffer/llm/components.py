"""Connected components of a graph of links, in a few shuffles per round."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from coffer.llm.common import stored


def _to_smallest(edges: DataFrame, keep_larger: bool) -> DataFrame:
    """Reconnect the neighbours of each node to the smallest of them and the node itself.

    With ``keep_larger`` only neighbours above the node move, else only those below it.
    """
    around = edges.select("a", "b")
    if keep_larger:
        around = around.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = around.join(least, "a")
    if keep_larger:
        moved = moved.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b")))
    return moved.filter("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """node, component (its smallest node) for every node of ``links`` (a, b), both longs.

    Alternates between linking the larger and the smaller neighbours of each
    node to the smallest one, until every component is a star around its
    smallest node. The rounds needed grow with the logarithm of the nodes.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a > b").distinct(), "links")
    while True:
        edges = stored(_to_smallest(_to_smallest(edges, keep_larger=True), keep_larger=False), "links")
        # A star forest: every node has one link, and no link's target has a link of its own.
        targets = edges.select(F.col("b").alias("a")).distinct()
        linked_twice = edges.groupBy("a").count().filter("count > 1").select("a")
        if edges.join(targets, "a", "left_semi").select("a").union(linked_twice).isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
