"""Ranking, running statistics and top-k.

``rank_with_running_stats`` gives each row its 1-based position within its
group under a descending order, plus running minimum, maximum and mean over
the rows at or above it (ties included).  A plain ``Window.partitionBy``
would put a whole group in one task; a group holding a third of all rows
would then serialise the job.  Instead:

1. every row gets a block number from its place in the checkpointed input, so
   a hot group -- and a hot value or repeated row inside it -- is spread over
   many blocks, and the number never changes when a task is recomputed;
2. rows are numbered inside each (group, value, block);
3. blocks are counted, the counts are folded per (group, value), and the
   per-value table -- one row per distinct value of a group, however many
   rows carry it -- is scanned in group order for the rank offset and the
   running statistics of each value.  The scan itself is cut into ordered
   ranges that run in parallel, with the totals of earlier ranges carried
   in, so even a group with very many distinct values is not one task;
4. block offsets inside a value come from a scan over at most ``blocks``
   rows per value; the result is joined back to the rows on the block key.

Whole numbers add up to the same totals in any order, so for them the table of
values, which can be as large as the input, is not needed:

1. rows are sorted into ranges of bounded size by group, value and block;
2. rows are numbered and scanned inside their piece, which is what one range
   holds of one group;
3. where a group has several pieces, each takes over the totals of the pieces
   before it, and what the ties of its last value add in the pieces after it.
   Such pieces are at most two for each range, however many rows there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from rivulet.session import shared_dir

_BLOCK = "_blk"
_ORDER = "_ord"
_KEY = "_key"
_RANGE = "_rng"
_ROWNUM = "_rn"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rank_with_running_stats(
    df: DataFrame,
    by: Sequence[str],
    order: str | Column,
    rank: str = "rank",
    min_of: str | Column | None = None,
    max_of: str | Column | None = None,
    avg_of: str | Column | None = None,
    names: tuple[str, str, str] = ("running_min", "running_max", "running_avg"),
    blocks: int = 4096,
    materialize: bool = True,
) -> DataFrame:
    """Rank rows within ``by`` by ``order`` descending, nulls last.

    Adds ``rank`` (equal values take consecutive ranks in any order) and,
    for each of ``min_of``, ``max_of``, ``avg_of`` given, the minimum,
    maximum or mean over the group's rows whose order value is at or above
    the row's own, ties included.  A row with a null order value covers the
    whole group.  Aggregates ignore nulls.  Null group keys form one group.
    ``blocks`` bounds how many pieces one (group, value) is cut into.
    With ``materialize`` the prepared rows are checkpointed once, so an
    expensive input is computed once for the three branches that read it.
    """
    by = list(by)
    used = [_c(v) for v in (order, min_of, max_of, avg_of) if v is not None]
    if materialize and all(isinstance(f.dataType, IntegralType) for f in df.select(*used).schema):
        return _rank_whole_numbers(df, by, order, rank, min_of, max_of, avg_of, names, blocks)
    x = df.withColumn(_ORDER, _c(order))
    stat_inputs = {"_smin": min_of, "_smax": max_of, "_savg": avg_of}
    for name, expr in stat_inputs.items():
        if expr is not None:
            x = x.withColumn(name, _c(expr))
    x = x.withColumn(_KEY, F.struct(*[F.col(b) for b in by], F.col(_ORDER)))
    if materialize:
        # the rows feed the numbering and two summaries; write them once to
        # the shared checkpoint folder instead of recomputing the input
        # (e.g. parsing text) for every branch
        shared_dir(df.sparkSession)
        x = x.checkpoint(eager=True)
    # dealt out by place, so that repeated rows spread as well; the place of a
    # checkpointed row never changes
    place = F.xxhash64(F.monotonically_increasing_id()) if materialize else F.xxhash64(*df.columns)
    x = x.withColumn(_BLOCK, F.pmod(place, F.lit(blocks)))

    # number rows inside each (group, value, block)
    numbered = x.withColumn(
        _ROWNUM, F.row_number().over(Window.partitionBy(_KEY, _BLOCK).orderBy(_ORDER))
    )

    # block counts, then per-value totals
    block_aggs = [F.count(F.lit(1)).alias("_n")]
    value_aggs = [F.sum("_n").alias("_vn")]
    if min_of is not None:
        block_aggs.append(F.min("_smin").alias("_bmin"))
        value_aggs.append(F.min("_bmin").alias("_vmin"))
    if max_of is not None:
        block_aggs.append(F.max("_smax").alias("_bmax"))
        value_aggs.append(F.max("_bmax").alias("_vmax"))
    if avg_of is not None:
        block_aggs += [F.sum("_savg").alias("_bsum"), F.count("_savg").alias("_bcnt")]
        value_aggs += [F.sum("_bsum").alias("_vsum"), F.sum("_bcnt").alias("_vcnt")]
    block_counts = numbered.groupBy(_KEY, _BLOCK).agg(*block_aggs)
    values = block_counts.groupBy(_KEY).agg(*value_aggs)

    # scan each group's distinct values in order: the per-value table is cut
    # into ordered ranges (a group with very many distinct values spans
    # several), each range is scanned on its own, and the totals of the
    # ranges before it are carried in
    groups = [f"_g{i}" for i in range(len(by))]
    values = values.select(
        "*", *[F.col(f"{_KEY}.{b}").alias(g) for b, g in zip(by, groups)], F.col(f"{_KEY}.{_ORDER}").alias(_ORDER)
    )
    desc = F.col(_ORDER).desc_nulls_last()
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = (
        values.repartitionByRange(parts, *[F.col(g).asc_nulls_first() for g in groups], desc)
        .withColumn("_vp", F.spark_partition_id())
        .withColumn("_gk", F.struct(*groups))
    )
    if materialize:
        # fixes the range cut for the two scans below
        ranged = ranged.checkpoint(eager=True)
    local = Window.partitionBy("_gk", "_vp").orderBy(desc).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("_gk").orderBy("_vp").rowsBetween(Window.unboundedPreceding, -1)
    scans = {"n": ("sum", "_vn")}
    if min_of is not None:
        scans["min"] = ("min", "_vmin")
    if max_of is not None:
        scans["max"] = ("max", "_vmax")
    if avg_of is not None:
        scans["sum"], scans["cnt"] = ("sum", "_vsum"), ("sum", "_vcnt")
    fns = {"sum": F.sum, "min": F.min, "max": F.max}
    in_range = ranged.select(_KEY, "_gk", "_vp", "_vn",
                             *[fns[fn](c).over(local).alias(f"_l{k}") for k, (fn, c) in scans.items()])
    totals = ranged.groupBy("_gk", "_vp").agg(*[fns[fn](c).alias(f"_t{k}") for k, (fn, c) in scans.items()])
    carried = totals.select("_gk", "_vp", *[fns[fn](f"_t{k}").over(earlier).alias(f"_c{k}")
                                             for k, (fn, _) in scans.items()])
    both = in_range.join(carried, ["_gk", "_vp"])

    def total(k: str):
        return F.coalesce(F.col(f"_c{k}"), F.lit(0)) + F.coalesce(F.col(f"_l{k}"), F.lit(0))

    stats = [(total("n") - F.col("_vn")).alias("_voffset")]
    if min_of is not None:
        stats.append(F.least("_cmin", "_lmin").alias(names[0]))
    if max_of is not None:
        stats.append(F.greatest("_cmax", "_lmax").alias(names[1]))
    if avg_of is not None:
        stats.append(F.when(total("cnt") > 0, total("sum") / total("cnt")).alias(names[2]))
    value_stats = both.select(_KEY, *stats)

    # offset of each block inside its value
    before = Window.partitionBy(_KEY).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    block_offsets = block_counts.select(_KEY, _BLOCK, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_boffset"))
    summary = block_offsets.join(value_stats, _KEY)

    out = numbered.join(summary, [_KEY, _BLOCK], "inner")
    out = out.withColumn(rank, (F.col("_voffset") + F.col("_boffset") + F.col(_ROWNUM)).cast("int"))
    drop = [_KEY, _BLOCK, _ORDER, _ROWNUM, "_voffset", "_boffset", "_smin", "_smax", "_savg"]
    return out.drop(*[c for c in drop if c in out.columns])


def _rank_whole_numbers(df: DataFrame, by: list[str], order: str | Column, rank: str, min_of: str | Column | None,
                        max_of: str | Column | None, avg_of: str | Column | None, names: tuple[str, str, str],
                        blocks: int) -> DataFrame:
    """``rank_with_running_stats`` where all values are whole numbers, with fewer moves of the rows."""
    shared_dir(df.sparkSession)
    x = df.checkpoint()
    # dealt out by place, so that repeated rows spread as well; the place of a
    # checkpointed row never changes
    place = F.xxhash64(F.monotonically_increasing_id())
    x = x.withColumns({_ORDER: _c(order), _BLOCK: F.pmod(place, F.lit(blocks)).cast("int")})
    desc = F.col(_ORDER).desc_nulls_last()
    ranged = x.repartitionByRange(*[F.col(b).asc() for b in by], desc, _BLOCK).withColumn(_RANGE, F.spark_partition_id())

    def add(a: Column, b: Column) -> Column:
        return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))

    # each statistic with how it runs on over rows, and how two parts of it are put together
    stats = {"_n": (F.count, F.lit(1), add)}
    if min_of is not None:
        stats["_min"] = (F.min, _c(min_of), F.least)
    if max_of is not None:
        stats["_max"] = (F.max, _c(max_of), F.greatest)
    if avg_of is not None:
        stats |= {"_sum": (F.sum, _c(avg_of), add), "_cnt": (F.count, _c(avg_of), add)}
    piece = Window.partitionBy(*by, _RANGE)
    with_ties = piece.orderBy(desc).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    # ties are numbered by block, so that their ranks don't depend on the order in which rows arrive
    in_piece = piece.orderBy(desc, _BLOCK)
    numbered = ranged.withColumns(
        {_ROWNUM: F.row_number().over(in_piece), "_ends": F.lead(F.lit(True)).over(in_piece).isNull()})
    scanned = numbered.withColumns({k: run(value).over(with_ties) for k, (run, value, _) in stats.items()})
    scanned = scanned.drop(_BLOCK).checkpoint()

    # the first and last row of each piece tell its totals and which ties go on in the next
    edge = F.struct(_ORDER, *stats)
    pieces = scanned.where((F.col(_ROWNUM) == 1) | F.col("_ends")).groupBy(*by, _RANGE).agg(
        F.min_by(edge, _ROWNUM).alias("_first"), F.max_by(edge, _ROWNUM).alias("_last"))
    group = Window.partitionBy(*by)
    pieces = pieces.withColumn("_pieces", F.count(F.lit(1)).over(group)).where("_pieces > 1")
    in_order = group.orderBy(_RANGE)
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    totals = {k: (F.sum if join is add else run)(F.col(f"_last.{k}")).over(earlier) for k, (run, _, join) in stats.items()}
    pieces = pieces.withColumn("_before", F.struct(*[total.alias(k) for k, total in totals.items()]))
    # a value that begins several pieces ends in the last of them
    same_first = Window.partitionBy(*by, f"_first.{_ORDER}").orderBy(_RANGE).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    up_to_first = F.struct(F.col(f"_first.{_ORDER}").alias(_ORDER), *[
        join(F.col(f"_before.{k}"), F.col(f"_first.{k}")).alias(k) for k, (_, _, join) in stats.items()])
    pieces = pieces.withColumn("_tied", F.last(up_to_first).over(same_first)).withColumn("_tied", F.lead("_tied").over(in_order))
    tied = F.when(F.col(f"_tied.{_ORDER}").eqNullSafe(F.col(f"_last.{_ORDER}")), F.col("_tied"))
    keys = [f"_by{i}" for i in range(len(by))]
    pieces = pieces.select(*[F.col(b).alias(k) for b, k in zip(by, keys)], F.col(_RANGE).alias("_piece"), "_before",
                           F.col(f"_last.{_ORDER}").alias("_tie"), tied.alias("_tied"))

    same_piece = F.col(_RANGE) == F.col("_piece")
    for b, k in zip(by, keys):
        same_piece &= F.col(b).eqNullSafe(F.col(k))
    out = scanned.join(F.broadcast(pieces), same_piece, "left")
    goes_on = F.col("_tied").isNotNull() & F.col(_ORDER).eqNullSafe(F.col("_tie"))
    total = {k: F.when(goes_on, F.col(f"_tied.{k}")).otherwise(join(F.col(f"_before.{k}"), F.col(k)))
             for k, (_, _, join) in stats.items()}
    results = []
    if min_of is not None:
        results.append(total["_min"].alias(names[0]))
    if max_of is not None:
        results.append(total["_max"].alias(names[1]))
    if avg_of is not None:
        results.append(F.when(total["_cnt"] > 0, total["_sum"] / total["_cnt"]).alias(names[2]))
    return out.select(*df.columns, *results, add(F.col("_before._n"), F.col(_ROWNUM)).cast("int").alias(rank))


def top_k(df: DataFrame, order: str | Column, k: int = 20, tiebreak: Sequence[str | Column] = ()) -> DataFrame:
    """The first ``k`` rows by ``order`` descending, nulls last.

    Plans as a per-partition top-k merged on one task (no full sort), so
    only ``k`` rows per input partition move.
    """
    return df.orderBy(_c(order).desc_nulls_last(), *[_c(t) for t in tiebreak]).limit(k)


def top_k_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: str | Column,
    k: int,
    rank: str = "rank",
    tiebreak: Sequence[str | Column] = (),
) -> DataFrame:
    """The first ``k`` rows of every group by ``order`` descending, nulls last.

    Written as ``row_number() <= k`` over the group, which Spark plans as a
    group limit inside every input partition before the shuffle and a final
    one after it: at most ``k`` rows per group and input partition move, so
    a hot group is not gathered in one task.  ``rank`` numbers the kept rows
    from 1.
    """
    ordering = [_c(order).desc_nulls_last(), *[_c(t) for t in tiebreak]]
    ranked = df.withColumn(rank, F.row_number().over(Window.partitionBy(*by).orderBy(*ordering)))
    return ranked.where(F.col(rank) <= F.lit(k))


def limit_rows(df: DataFrame, n: int = 100, order_by: Sequence[str | Column] = ()) -> DataFrame:
    """``n`` rows; the first ``n`` under ``order_by`` when it is given."""
    if order_by:
        return df.orderBy(*[_c(c) for c in order_by]).limit(n)
    return df.limit(n)
