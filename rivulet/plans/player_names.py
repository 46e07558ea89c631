"""Player names that may be one name spelled differently."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.plans.common import read_table_file
from rivulet.session import shared_dir


def plain_name(name: str) -> str:
    """The name in lower case, without accents and surplus white space."""
    letters = (c for c in unicodedata.normalize("NFD", name.lower()) if not unicodedata.category(c).startswith("M"))
    return " ".join("".join(letters).split())


# How many rare pieces two names must have in common to be compared, by how many pieces of the
# longer name may be missing from the other: more for short names, as long ones have too many choices.
_MEETING = ((7, 4), (16, 3), (60, 2))
_STAND_INS = (-1, -2, -3)


def _with_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        plain = [plain_name(n) for n in batch["player_name"].to_pylist()]
        pieces = [sorted({ord(a) << 21 | ord(b) for a, b in zip(p, p[1:])}) for p in plain]
        yield pa.RecordBatch.from_arrays([batch["player_name"], pa.array(plain, pa.string()), pa.array(pieces, pa.list_(pa.int64()))],
                                         ["player_name", "plain", "pieces"])


def _meeting_points(pieces: list[int], share: Fraction) -> tuple[int, list[tuple[int, ...]]]:
    """How many pieces a name shares with any shorter similar one, and all choices of pieces at which it meets similar names.

    ``pieces`` go from rare to common.  Two names with at least c pieces in
    common have the first m of these among their first n - c + m, n being a
    name's own number.  Where c may be below m, stand-ins that all names have
    follow the pieces.
    """
    n = len(pieces)
    missing = lambda size: size - ceil(size * share)
    together = lambda size: next((m for most, m in _MEETING if missing(size) <= most), 1)
    points = []
    for m in range(together(int(n / share)), together(n) + 1):
        points += combinations([*pieces, *_STAND_INS[:m - 1]][:missing(n) + m], m)
    return together(n), points


def similar_names(players: DataFrame, at_least: str = "0.7") -> DataFrame:
    """Pairs of different names whose pieces overlap by ``at_least``: name_a, name_b, similarity, same_birthday.

    Pieces are the pairs of neighbouring characters of the plain name; the
    similarity is the share of pieces that both have.  Two names that are
    similar enough have several of the rarest pieces of each in common, so only
    names that meet in such a group of pieces are compared, and none is missed.
    """
    shared_dir(players.sparkSession)
    limit = Fraction(at_least)
    over, under = limit.numerator, limit.denominator
    names = players.where("player_name IS NOT NULL").groupBy("player_name").agg(F.collect_set("birthday").alias("birthdays"))
    names = names.checkpoint()
    spelled = names.select("player_name").mapInArrow(_with_pieces, "player_name string, plain string, pieces array<long>")
    spelled = spelled.where(F.size("pieces") > 0).checkpoint()

    # plain names once each, their pieces from rare to common
    plain = spelled.select("plain", "pieces").dropDuplicates(["plain"])
    pieces = plain.select("plain", F.explode("pieces").alias("piece"))
    rare_first = (pieces.join(pieces.groupBy("piece").agg(F.count(F.lit(1)).alias("names")), "piece").groupBy("plain")
                  .agg(F.sort_array(F.collect_list(F.struct("names", "piece")))["piece"].alias("pieces"))).checkpoint()

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):  # a long name has thousands of points
                part = batch.slice(at, 500)
                together, points = zip(*(_meeting_points(p, limit) for p in part["pieces"].to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(together, pa.int32()), pa.array(points, pa.list_(pa.list_(pa.int64())))],
                    ["plain", "pieces", "together", "points"])

    keyed = (rare_first.mapInArrow(meet, "plain string, pieces array<long>, together int, points array<array<long>>")
             .withColumn("point", F.explode("points")).withColumn("point", F.xxhash64("point")).drop("points"))
    a, b = (keyed.select("point", *[F.col(c).alias(f"{c}_{side}") for c in ("plain", "pieces", "together")]) for side in "ab")
    size_a, size_b = F.size("pieces_a"), F.size("pieces_b")
    shared = F.array_intersect("pieces_a", "pieces_b")
    # a pair that meets at several points counts at that of its first common pieces
    first = F.slice(F.concat("shared", F.array(*map(F.lit, _STAND_INS)).cast("array<long>")), 1, F.least("together_a", "together_b"))
    # shuffled, as the many points of each name are more than one task should be sent
    met = (a.join(b.hint("merge"), "point").where("plain_a < plain_b")
           .where((size_a * under >= size_b * over) & (size_b * under >= size_a * over))
           .withColumn("shared", shared).withColumn("common", F.size("shared")).withColumn("all", size_a + size_b - F.col("common"))
           .where(F.col("common") * under >= F.col("all") * over)
           .where(F.col("point") == F.xxhash64(first))
           .select("plain_a", "plain_b", (F.col("common") / F.col("all")).alias("similarity")))
    same = rare_first.select(F.col("plain").alias("plain_a"), F.col("plain").alias("plain_b"), F.lit(1.0).alias("similarity"))

    about = spelled.join(names, "player_name")
    left, right = (about.select(F.col("plain").alias(f"plain_{i}"), F.col("player_name").alias(f"n{i}"),
                                F.col("birthdays").alias(f"d{i}")) for i in "ab")
    pairs = met.unionByName(same).join(left, "plain_a").join(right, "plain_b")
    pairs = pairs.where((F.col("plain_a") != F.col("plain_b")) | (F.col("na") < F.col("nb")))
    return pairs.select(F.least("na", "nb").alias("name_a"), F.greatest("na", "nb").alias("name_b"), "similarity",
                        F.arrays_overlap("da", "db").alias("same_birthday"))


def similar_player_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return similar_names(read_table_file(spark, data_dir, "players"))
