"""Graph operators: rounds of joins, each written to the shared folder so that plans stay short."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rivulet.session import run_dir


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def centrality(links: DataFrame, damping: float = 0.85, tolerance: float = 1e-6) -> DataFrame:
    """PageRank over weighted ``links`` (source, target, weight): node, score.

    A node hands ``damping`` of its score on along its links by weight; one
    without links hands it on to all nodes equally.  Scores add up to 1.  The
    rounds end once no score changes by more than ``tolerance`` of itself.
    """
    folder = run_dir(links.sparkSession, "centrality")
    out = links.groupBy("source").agg(F.sum("weight").alias("_out"))
    shares = _written(links.join(out, "source").select("source", "target", (F.col("weight") / F.col("_out")).alias("share")),
                      f"{folder}/shares")
    nodes = shares.select(F.explode(F.array("source", "target")).alias("node")).distinct().join(
        out.select(F.col("source").alias("node"), F.lit(True).alias("linked")), "node", "left")
    nodes = _written(nodes, f"{folder}/nodes")
    size = nodes.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("linked").isNull()).alias("ends")).first()
    if not size.n:
        return nodes.select("node", F.lit(0.0).alias("score"))
    scores, ends = nodes.withColumn("score", F.lit(1.0 / size.n)), size.ends / size.n
    for i in range(1000):
        seen = Observation(f"centrality_{i}")
        received = shares.join(scores, F.col("node") == F.col("source")).groupBy("target").agg(
            F.sum(F.col("score") * F.col("share")).alias("_received"))
        to_all = (1 - damping + damping * ends) / size.n
        new = to_all + damping * F.coalesce("_received", F.lit(0.0))
        scores = _written(
            scores.join(received, F.col("node") == F.col("target"), "left")
            .select("node", "linked", new.alias("score"), F.abs(new / F.col("score") - 1).alias("_change"))
            .observe(seen, F.max("_change").alias("change"), F.sum(F.when(F.col("linked").isNull(), F.col("score"))).alias("ends"))
            .drop("_change"), f"{folder}/{i}")
        ends = seen.get["ends"] or 0.0
        if seen.get["change"] <= tolerance:
            break
    return scores.select("node", "score")


def connected(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``nodes`` (node) with ``root``, the smallest node that ``links`` (a, b; both directions given) lead to.

    In each round a node takes the smallest root of its neighbours, then the
    root of that root, so long chains need few rounds.
    """
    folder = run_dir(nodes.sparkSession, "connected")
    roots = _written(nodes.select("node", F.col("node").alias("root")), f"{folder}/start")
    links = _written(links.select("a", "b"), f"{folder}/links")
    for i in range(10_000):
        seen = Observation(f"connected_{i}")
        near = links.join(roots, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("_near"))
        lower = _written(roots.join(near, F.col("node") == F.col("a"), "left").select(
            "node", F.least("root", "_near").alias("root"), F.col("root").alias("_old")), f"{folder}/{i}_lower")
        further = lower.select(F.col("node").alias("_node"), F.col("root").alias("_further"))
        roots = _written(
            lower.join(further, F.col("root") == F.col("_node")).select("node", F.col("_further").alias("root"), "_old")
            .observe(seen, F.count_if(F.col("root") != F.col("_old")).alias("changed")).drop("_old"), f"{folder}/{i}")
        if not seen.get["changed"]:
            return roots
    raise RuntimeError("the links did not settle")
