"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.tables import stored


def _lowest_neighbour(links: DataFrame) -> DataFrame:
    """For each node with links, the smallest id among itself and its neighbours."""
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    return low.select("a", F.least("a", "low").alias("low"))


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select(F.inline(F.expr("array(struct(a, b), struct(b AS a, a AS b))")))


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked node: node, component.

    `links` has two id columns, a and b. Stars are merged in turn (large star, small star), which
    needs about log(n) rounds even on long chains. Only minima are taken per node, so a node with
    very many links is no single task's load. It runs until nothing changes.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = _both_ways(links)
        larger = both.join(_lowest_neighbour(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = larger.where("a <> b").distinct()
        low = links.groupBy("a").agg(F.min("b").alias("low"))
        smaller = links.join(low, "a").select(F.inline(F.expr("array(struct(a, low AS b), struct(b AS a, low AS b))")))
        links = stored(smaller.where("a <> b").distinct())
        new = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = new
