"""Connected components of a link table, computed by joins and minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.llm.common import stored


def _hook(links: DataFrame, down: bool) -> DataFrame:
    """Attach the neighbours of every node to the smallest one.

    ``down`` attaches the smaller neighbours and the node itself, otherwise the
    larger neighbours. A node's neighbours are never gathered: the minimum is
    combined before the shuffle and joined back, and adaptive execution splits
    the rows of a node with many neighbours.
    """
    if down:
        near = links
        own = links.select("node").distinct().withColumn("other", F.col("node"))
    else:
        near = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        own = None
    low = near.groupBy("node").agg(F.min("other").alias("low")).select(
        F.col("node"), F.least("node", "low").alias("low"))
    pairs = near.union(own) if down else near.where("other > node")
    return (
        pairs.join(low, "node")
        .select(F.col("other").alias("node"), F.col("low").alias("other"))
        .where("node > other")
        .distinct()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node that each linked node reaches.

    ``links`` holds (node, other) pairs of integers in any direction. Nodes
    that are their component's smallest, and nodes without links, are left out.
    Alternates attaching larger and smaller neighbours until nothing changes,
    which takes a number of passes that grows with the logarithm of the input.
    """
    edges = links.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
    edges = stored(edges.where("node > other").distinct())
    mark = edges.select(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)")))
    before = mark.first()
    while before[0]:
        edges = stored(_hook(_hook(edges, down=False), down=True))
        after = edges.select(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    return edges.select("node", F.col("other").alias("component"))
