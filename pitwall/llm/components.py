"""Connected components by alternating large-star and small-star steps.

A large-star step links every larger neighbour of a node to the smallest node around it; a
small-star step does the same with the smaller neighbours.  Alternating them turns every
component into a star around its smallest node in a logarithmic number of rounds, and no
step gathers the neighbours of a node: minima are combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.shared import staged


def _around(links: DataFrame) -> DataFrame:
    """Each link (u, v) with the smallest node among u and its neighbours in ``links``."""
    smallest = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return links.join(smallest, "u")


def large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _around(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def small_star(edges: DataFrame) -> DataFrame:
    """Expects edges with u > v, as :func:`large_star` returns them."""
    star = _around(edges)
    return (star.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(star.select("u", F.col("m").alias("v")))
            .filter("u != v").distinct())


def star_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node that an edge (u, v) touches.

    The component is the smallest node that can be reached.  Loops and repeated edges are
    allowed, edges with a NULL end are ignored; without edges the result is empty.
    """
    edges = staged(edges.filter("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges")
    state = None
    while True:
        edges = staged(small_star(staged(large_star(edges), "large-stars")), "small-stars")
        # Unchanged edges are stars: the two steps have no other fixed point.
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state or not now[0]:
            break
        state = now
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))
