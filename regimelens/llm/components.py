"""Connected components of a link table by alternating stars, as joins and aggregates.

Each pass links every node to the smallest node that it or its neighbours know
(large stars, then small stars).  The number of passes grows with the logarithm
of the longest chain.  The links stay in the cluster; only their count and a
checksum reach the driver, to see whether a pass changed anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Links whose nodes are sent to every task at most, about 10 MB; more are joined by shuffling.
BROADCAST_LINKS = 250_000
#: Links that are worth a task of their own.
TASK_LINKS = 50_000


def _state(links: DataFrame):
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node.

    ``links`` has two bigint columns ``a`` and ``b``; direction, repeats and
    loops do not matter, and rows with a null are ignored.  Returns ``node`` and
    ``component``, the smallest node reachable.  Nodes without a link to another
    node are absent.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    links = links.checkpoint()
    before = _state(links)
    # Many passes over few links would leave a small file for each task and shuffle.
    tasks = 1 + before[0] // TASK_LINKS
    links = links.coalesce(tasks)
    sent = F.broadcast if before[0] <= BROADCAST_LINKS else lambda least: least
    while before[0]:
        # Large star: every larger neighbour moves to the smallest node around.
        both = links.union(links.select("root", "node"))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        large = both.where("root > node").join(sent(least), "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        # Small star: every smaller neighbour, and the node itself, move to the smallest one.
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(sent(least), "node").select(F.explode(F.array("node", "root")).alias("node"), F.col("least").alias("root"))
        links = small.where("node <> root").distinct().coalesce(tasks).checkpoint()
        after = _state(links)
        if after == before:
            break
        before = after
    roots = links.select("root").distinct().coalesce(tasks)
    return links.union(roots.select("root", "root")).toDF("node", "component")
