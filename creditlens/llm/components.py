"""Connected components of an undirected link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node.

    ``links`` has BIGINT columns ``a`` and ``b``; order, repeats and self-links do not
    matter, and a link with a null end is ignored.  Returns ``node`` and ``component``
    for each node that has a link to another node (an empty table gives an empty one).

    Each step hangs every node's larger neighbours on the smallest node it knows, then
    does the same with its smaller neighbours, so long chains shorten geometrically.
    Nodes are reduced to their minimum before a shuffle; a node with very many links is
    only ever the probed side of a join, which adaptive execution splits.
    """
    edges = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        "links",
    )
    before = None
    while (now := _signature(edges)) != before:
        before = now
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy(F.col("u").alias("n")).agg(F.min("v").alias("low"))
        hung = both.join(lowest, F.col("u") == F.col("n")).where("v > u").select(
            F.col("v").alias("u"), F.least("low", F.col("n")).alias("v")
        ).distinct()
        hung = saved(hung, "links")
        lowest = hung.groupBy(F.col("u").alias("n")).agg(F.min("v").alias("low"))
        down = hung.join(lowest, F.col("u") == F.col("n"))
        edges = saved(
            down.where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
            .union(lowest.select("n", "low")).distinct(),
            "links",
        )
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _signature(edges: DataFrame) -> tuple:
    """Count and order-free checksum of the link table: equal when a step changed nothing."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
