"""Mixing sources to target shares: how often each document enters a training mix.

Every source is to fill a share of all words.  That asks for a fractional
number of copies of each of its documents, the same for all: 1.4 copies mean
one copy, and another with probability 0.4.  These fractions are settled by
pivotal rounding.  Two open documents of a source trade words at random, in
expectation none, until one of them needs no copy more or exactly one; the
other goes on to meet the next.  The words taken from the source stay the
same throughout, so they end within one document of its target.

Documents are dealt into blocks.  Each block leaves one open document at most,
and these meet in blocks of the next level, up to a single one for a source.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.common import stored, table

# Documents that meet in one task.
_BLOCK = 4096
_ROUNDED = "doc_id long, source string, size long, source_size long, target double, copies int, part double, key long, block long"


def source_targets(sizes: DataFrame, weights: Sequence[int] = (1, 2, 3), most: int = 3) -> DataFrame:
    """``sizes``, a row for each source with its ``source_size``, with the words to take of it as ``target``.

    The sources in
    code-point order, null last, weigh ``weights`` over and over.  They share all
    words by weight, but none gets over ``most`` times its size; what is left
    over is shared among the others again.
    """
    spark = sizes.sparkSession
    order = F.col("source").asc_nulls_last()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = stored(sizes.repartitionByRange(parts, order).withColumn("range", F.spark_partition_id()), "mixing", "sources")
    # one row for each range of sources
    before = ranges.groupBy("range").count().select(
        "range", F.coalesce(F.sum("count").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)),
                            F.lit(0)).alias("before"))
    place = F.col("before") + F.row_number().over(Window.partitionBy("range").orderBy(order)) - 1
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (place % len(weights) + 1).cast("int"))
    weighed = stored(ranges.join(before, "range").select(*sizes.columns, weight.alias("weight")), "mixing", "weights")
    limit, level = most * F.col("source_size"), 0.0
    while True:
        full = limit <= F.col("weight") * level
        sums = weighed.agg(F.sum("source_size").alias("all"), F.sum(F.when(full, limit)).alias("full"),
                           F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        raised = (sums["all"] - (sums["full"] or 0)) / sums["open"] if sums["open"] else level
        if raised <= level:  # no further source is full
            return weighed.select(*sizes.columns, F.least(limit, F.col("weight") * level).cast("double").alias("target"))
        level = raised


def mix_sources(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), most: int = 3, seed: int = 0) -> DataFrame:
    """Copies of every document in a mix that meets ``source_targets``.

    Returns doc_id, source, size (words between ASCII white space), source_size,
    target (its source's words in the mix), copies and taken (size times copies).
    No document gets over ``most`` copies.  The result depends on the rows and
    ``seed`` alone, not on how they are partitioned.  A null text has no words;
    null is a source of its own; repeated rows are documents of their own; a
    document without words gets no copy.  Other columns are ignored.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")
    # rows that are equal in all of this are told apart by a number
    sized = stored(docs.select(F.col("doc_id").cast("long"), "source", size.alias("size"))
                   .groupBy("doc_id", "source", "size").agg(F.count(F.lit(1)).alias("rows")), "mixing", "sizes")
    sources = sized.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"),
                                          F.sum("rows").alias("documents"))
    about = stored(source_targets(sources, weights, most), "mixing", "targets")
    largest = (about.agg(F.max("documents")).first()[0] or 0) // _BLOCK
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    key = F.xxhash64("doc_id", "size", "number", F.lit(seed))
    open_ = (sized.withColumn("number", F.explode(F.sequence(F.lit(1), F.col("rows"))))
             .join(about.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")))
             .select("doc_id", "source", "size", "source_size", "target", F.floor(share).cast("int").alias("copies"),
                     (share - F.floor(share)).alias("part"), key.alias("key"),
                     F.pmod(F.shiftrightunsigned(key, 8), F.floor(F.col("documents") / _BLOCK) + 1).alias("block")))
    settled = None
    level = 0
    while True:
        last = largest == 0
        done = stored(open_.groupBy("source", "block").applyInArrow(_round_block(seed + level, last), _ROUNDED), "mixing", f"level_{level}")
        settled = done.where("part = 0") if settled is None else settled.unionByName(done.where("part = 0"))
        if last:
            break
        open_ = done.where("part > 0").withColumn("block", F.floor(F.col("block") / _BLOCK))
        largest //= _BLOCK
        level += 1
    return settled.select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))


def _round_block(seed: int, last: bool) -> Callable[[pa.Table], pa.Table]:
    """Settle the fractions ``part`` of a block's documents but one.

    With ``last`` that one is settled too, to the nearer side.  If it is long, the words
    then missing or too many are made up by turning others of the block, where that helps.
    """
    def settle(rows: pa.Table) -> pa.Table:
        # from long to short, so that what stays open is short
        rows = rows.sort_by([("size", "descending"), ("key", "ascending"), ("doc_id", "ascending")])
        size, part = rows["size"].to_pylist(), rows["part"].to_pylist()
        chance = random.Random(f"{seed} {rows['source'][0]} {rows['block'][0]}")
        held, open_ = None, []
        for i, n in enumerate(size):
            if not n:
                part[i] = 0.0
            elif 0 < part[i] < 1:
                open_.append(i)
                held = i if held is None else _trade(held, i, size, part, chance)
        if held is not None and last:
            missing = part[held] * size[held]
            part[held] = float(part[held] >= 0.5)
            missing -= part[held] * size[held]
            for i in open_:
                change = size[i] if part[i] == 0 else -size[i]
                if abs(missing - change) < abs(missing):
                    part[i], missing = 1 - part[i], missing - change
        copies = [c + (p == 1) if n else 0 for c, p, n in zip(rows["copies"].to_pylist(), part, size)]
        at = rows.schema.get_field_index
        rows = rows.set_column(at("copies"), "copies", pa.array(copies, pa.int32()))
        return rows.set_column(at("part"), "part", pa.array([0.0 if p == 1 else p for p in part], pa.float64()))

    return settle


def _trade(a: int, b: int, size: list[int], part: list[float], chance: random.Random) -> int | None:
    """Move words between documents ``a`` and ``b`` until one is settled; returns the one still open."""
    to_a = min((1 - part[a]) * size[a], part[b] * size[b])
    to_b = min(part[a] * size[a], (1 - part[b]) * size[b])
    if chance.random() * (to_a + to_b) < to_b:  # each way as likely as the other way is far
        a, b = b, a
    # words go from a to b: either a is used up, or b is full
    if part[a] * size[a] <= (1 - part[b]) * size[b]:
        part[b] += part[a] * size[a] / size[b]
        part[a], still = 0.0, b
    else:
        part[a] -= (1 - part[b]) * size[b] / size[a]
        part[b], still = 1.0, a
    if 1e-9 < part[still] < 1 - 1e-9:
        return still
    part[still] = float(round(part[still]))
    return None


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies of every document in a mix whose sources weigh 1, 2, 3 in turn, each used three times at most."""
    return mix_sources(table(spark, data_dir, "documents"))
