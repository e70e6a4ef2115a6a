"""Connected components of an edge table, by alternating large-star and small-star steps.

Each step re-hangs a node's neighbours under the smallest of them.  Long
chains collapse to stars in a number of rounds that grows with the logarithm
of the graph, and the loop ends when a round changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.session import cut_lineage


def _smallest(links: DataFrame) -> DataFrame:
    return links.groupBy("u").agg(F.min("v").alias("low"))


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node with an edge; component is the smallest node reachable.

    Edges with a null end are left out, and so are loops: a node linked only
    with itself gets no row.
    """
    links = cut_lineage(
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(edges[a].isNotNull() & edges[b].isNotNull()).where("u > v").distinct()
    )
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        before = state
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(_smallest(both), "u").where("v > u").select(F.col("v").alias("u"), F.least("u", "low").alias("v"))
        low = _smallest(large)
        hung = large.join(low, "u").where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        links = cut_lineage(hung.unionByName(low.select("u", F.col("low").alias("v"))).distinct())
