"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightjar.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that links lead to.

    ``edges`` has the columns ``a`` and ``b`` of one orderable type; direction and repeats do not
    matter, and a node without links is listed if it has an edge to itself.  Every turn links the
    neighbours of a node to the smallest of them, first the larger ones and then the smaller ones,
    until each component is a star; that takes about log2 of the number of nodes in turns.
    """
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    links = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, state = _measured(links.distinct())
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _to_smallest(both).filter("n > a").select(F.col("n").alias("a"), F.col("m").alias("b"))
        smaller = _to_smallest(larger.filter("a <> b").distinct())
        # The node itself and all its smaller neighbours now point to the smallest of them.
        joined = smaller.select(F.explode(F.array("a", "n")).alias("a"), F.col("m").alias("b"))
        links, now = _measured(joined.filter("a <> b").distinct())
        if now == state:
            break
        state = now
    return nodes.join(links.toDF("node", "to"), "node", "left").select(
        "node", F.coalesce("to", "node").alias("component"))


def _to_smallest(links: DataFrame) -> DataFrame:
    """Each link a, n with m, the smallest of a and its neighbours n."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    return links.select("a", F.col("b").alias("n")).join(smallest, "a").withColumn("m", F.least("a", "m"))


def _measured(links: DataFrame) -> tuple[DataFrame, tuple]:
    """The stored links with a digest that changes whenever they do."""
    links = materialize(links)
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
    return links, tuple(row)
