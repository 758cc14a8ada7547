"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.tables import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Name every linked node by the smallest node it can reach.

    ``links`` has long columns ``a`` and ``b``; the result has ``node`` and
    ``component`` for each node with a link to another one. Every pass merges
    each node into its neighbour that comes first in a random order and keeps
    only links between merged nodes, so passes grow with the logarithm of a
    component's size. Each pass is written, and none holds a component together
    in one task.
    """
    order = F.struct(F.xxhash64("to").alias("h"), F.col("to").alias("to"))
    links = staged(links.where("a <> b").select("a", "b").distinct(), "links")
    passes = []
    while not links.isEmpty():
        both = links.select(F.col("a").alias("node"), F.explode(F.array("a", "b")).alias("to")).union(
            links.select(F.col("b").alias("node"), F.explode(F.array("a", "b")).alias("to")))
        heads = staged(both.groupBy("node").agg(F.min(order)["to"].alias("head")), "heads")
        passes.append(heads)
        links = staged(
            links.join(heads.select(F.col("node").alias("a"), F.col("head").alias("x")), "a")
            .join(heads.select(F.col("node").alias("b"), F.col("head").alias("y")), "b")
            .where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(),
            "links")
    if not passes:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    named = passes[0]
    for heads in passes[1:]:
        named = named.join(heads.select(F.col("node").alias("head"), F.col("head").alias("next")), "head", "left") \
            .select("node", F.coalesce("next", "head").alias("head"))
    first = named.groupBy("head").agg(F.min("node").alias("component"))
    return named.join(first, "head").select("node", "component")
