"""Connected components of a link table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node of every node of ``links`` (``a`` and ``b``, long).

    Returns ``node`` and ``component`` for all nodes but the smallest of each
    component. Every round hangs each node's neighbours below its smallest one
    (first the larger neighbours, then the smaller), which needs about as many
    rounds as the logarithm of the component's size. No node's neighbours are
    ever collected in one place.
    """
    edges = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
                        .distinct())
    before = None
    while True:
        both = edges.union(edges.select("component", "node").toDF("node", "component")).toDF("u", "v")
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").where("v <> m").select("v", "m").union(lowest.select("u", "m"))
        edges = cut_lineage(small.toDF("node", "component").distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if state == before:
            return edges
        before = state
