"""Connected components of a graph that is spread over the cluster.

Alternates two steps that redirect links towards smaller nodes until every node
points at the smallest one of its component. Each step is a grouped minimum and a
join, so a node with very many links is never gathered in one place, and the number
of rounds grows with the logarithm of a component's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import shared_dir


def _towards_minimum(links: DataFrame) -> DataFrame:
    """Connect the larger neighbours of every node to its smallest neighbour or itself."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .distinct())


def _towards_smaller(links: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them; links
    must lead from the larger node ``a`` to the smaller ``b``."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).distinct()


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it can reach, for every node that has
    a link and isn't a root itself. ``links`` has two long columns ``a`` and ``b``;
    loops and links with a NULL end are ignored."""
    shared_dir(links.sparkSession)
    links = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = _signature(links)
    while before[0]:
        links = _towards_smaller(_towards_minimum(links)).checkpoint()
        after = _signature(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
