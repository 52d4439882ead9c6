"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsight.sinks import store_and_read


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node with a link to another one.

    ``edges`` has two columns of one orderable type, in any order and with repeats;
    nulls and self-links are ignored. ``component`` is the smallest node of the group.

    Alternates two steps until nothing changes: hang every larger neighbour of a node on
    the smallest node around it, then do the same with the smaller neighbours. Distances
    to the smallest node shrink by a factor each time, so the number of rounds grows with
    the logarithm of the longest chain. Each round is stored in spark.checkpoint.dir.
    """
    left, right = (F.col(f"`{c}`") for c in edges.columns)
    links = store_and_read(
        edges.where(left != right).select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b")).distinct(),
        "component-links",
    )
    state = _state(links)
    while state[0]:
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        around_low = around.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        up = around.where("b > a").join(around_low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        up_low = up.groupBy("a").agg(F.min("b").alias("low"))
        down = up.join(up_low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = store_and_read(down.unionByName(up_low.withColumnRenamed("low", "b")).distinct(), "component-links")
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _state(links: DataFrame) -> tuple:
    """A count and an order-free hash of the links, equal when two rounds agree."""
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())
