"""Connected components of a link table, for any number of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulamart.session import cut_lineage


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """One row ``(node, component)`` per linked node; ``component`` is its least reachable node.

    Every node is hooked to the least node among its neighbours, alternately over its larger
    and its smaller ones, until the links are stars around the least node of each component.
    That takes a number of rounds logarithmic in the longest chain. Minima are combined before
    each shuffle, and the join with them can split a node that holds very many links. Links
    with a null end and links of a node to itself are ignored.
    """
    ends = links.select(F.col(left).alias("u"), F.col(right).alias("v")).where("u != v")
    stars = cut_lineage(ends.select(F.greatest("u", "v").alias("node"), F.least("u", "v").alias("component")).distinct(),
                        "links")
    before, now = None, _fingerprint(stars)
    while now != before:
        stars = cut_lineage(_hook_smaller(_hook_larger(stars)), "links")
        before, now = now, _fingerprint(stars)
    roots = stars.select(F.col("component").alias("node"), "component").distinct()
    return stars.unionByName(roots)


def _fingerprint(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first())


def _hook_larger(stars: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the least node of its neighbourhood."""
    both = stars.select(F.col("node").alias("u"), F.col("component").alias("v")).union(stars.select("component", "node"))
    least = cut_lineage(both.groupBy("u").agg(F.min("v").alias("least")), "least")
    return (both.join(least, "u").where("v > u")
            .select(F.col("v").alias("node"), F.least("u", "least").alias("component")).distinct())


def _hook_smaller(stars: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the least of them."""
    least = stars.groupBy("node").agg(F.min("component").alias("least"))
    moved = (stars.join(least, "node").where("component != least")
             .select(F.col("component").alias("node"), F.col("least").alias("component")))
    return least.withColumnRenamed("least", "component").union(moved).distinct()
