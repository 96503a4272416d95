"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (a long, b long) with the smallest node it can reach.

    Alternates the large-star and small-star steps: each node hands its larger
    neighbours, then its smaller ones, to the smallest neighbour.  The number of
    passes grows with the logarithm of the largest component, and a node with
    very many links costs one partial aggregate and a join that can be split.
    Self-links and null ends are ignored; no links give no rows.

    Returns ``node``, ``component``; the smallest node of a component is listed too.
    """
    edges = stored(_pairs(links.select("a", "b"), "a", "b"), "links")
    state = _state(edges)
    while True:
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
        both = both.union(edges.select(F.col("b"), F.col("a")))
        large = both.join(both.groupBy("u").agg(F.min("v").alias("m")), "u").where("v > u")
        large = _pairs(large.select("v", F.least("u", "m").alias("m")), "v", "m")
        small = large.join(large.groupBy("a").agg(F.min("b").alias("m")), "a")
        small = small.select(F.explode(F.array("a", "b")).alias("v"), "m")
        edges = stored(_pairs(small, "v", "m"), "links")
        before, state = state, _state(edges)
        if state == before:
            break
    labels = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels.union(edges.select("b", "b").distinct())


def _pairs(df: DataFrame, x: str, y: str) -> DataFrame:
    """Distinct links with the larger end as ``a``."""
    return df.where(F.col(x) != F.col(y)).select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).distinct()


def _state(edges: DataFrame) -> tuple:
    """A short summary that changes when the set of links does."""
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())
