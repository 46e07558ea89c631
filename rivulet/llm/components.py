"""Connected components of a table of links, in rounds of joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.common import stored


def _towards_smallest(links: DataFrame) -> DataFrame:
    """For each u of ``links`` (u, v): the smallest of u and its v."""
    return links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))


def components(links: DataFrame, job: str = "components") -> DataFrame:
    """Node and root (the smallest node reachable) of every node of ``links`` (u, v: long) that has a link.

    Each round first ties the larger neighbours of every node to its smallest
    neighbour, then ties its smaller neighbours to each other the same way,
    until every component is a star around its root.  The number of rounds
    grows with the logarithm of a component's size, and the number of links
    never grows.  What a round joins is read from files on both sides, so that
    Spark can split the links of a node that has very many.
    """
    down = links.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    down, before = stored(down, job, "links"), None
    while True:
        state = tuple(down.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if state == before:
            return down.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state
        both = down.unionByName(down.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = stored(_towards_smallest(both), job, "least")
        larger = stored(both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct(), job, "larger")
        least = stored(_towards_smallest(larger), job, "least")
        smaller = (larger.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                   .unionByName(least.select("u", F.col("m").alias("v"))).distinct())
        down = stored(smaller, job, "links")
