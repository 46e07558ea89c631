"""Player-rating jobs.

Players and their dated rating snapshots arrive as CSV text; the snapshots
come in several shards that are read as one table, bound by header name.
A snapshot's year is the integer before the first '-' of its date (no
other validation, so ``2016/03/18`` has no year).  A rating reads as a
number when it is a plain decimal (``71.0`` reads 71; null and ``NA`` are
skipped), and every mean skips only its own unreadable values.

The weighted score is ``2 * finishing + shot_power + acceleration`` -- a
weighted sum, not a weighted mean -- and is null if any term is null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.records import weighted_sum
from rivulet.functions.text import read_decimal, year_text
from rivulet.operators.aggregate import group_means
from rivulet.operators.filters import year_of
from rivulet.operators.hooks import map_column
from rivulet.operators.joins import enrich
from rivulet.operators.ranking import top_k, top_k_per_group
from rivulet.plans.common import read_table_file
from rivulet.schemas import PLAYER_ATTRIBUTES, PLAYERS, RATING_COLUMNS, SELECTED_PLAYERS
from rivulet.sinks.tables import LoadResult, load_files, write_files
from rivulet.sources.readers import read_csv

# Weights of the striker score, by attribute.
STRIKER_WEIGHTS = {"finishing": 2, "shot_power": 1, "acceleration": 1}


def _rating(c: str):
    return read_decimal(c, trim=True)


def yearly_scores(attributes: DataFrame, weights: Mapping[str, float] = STRIKER_WEIGHTS,
                  year: int | None = None) -> DataFrame:
    """Per (player_api_id, year): mean of each weighted attribute and the score."""
    snaps = attributes.select("player_api_id", year_of("date").alias("year"),
                              *[_rating(c).alias(c) for c in weights])
    snaps = snaps.where(F.col("year").isNotNull())
    if year is not None:
        snaps = snaps.where(F.col("year") == F.lit(year))
    means = group_means(snaps, ["player_api_id", "year"], list(weights))
    return means.withColumn("weighted_score", weighted_sum(weights))


def select_top_players(players: DataFrame, attributes: DataFrame, year: int = 2016,
                       weights: Mapping[str, float] = STRIKER_WEIGHTS, k: int = 20) -> DataFrame:
    """The ``k`` best-scoring players of ``year``, then joined to their profiles.

    The top-k is taken before the join, so a kept player without a profile
    leaves fewer than ``k`` rows and nobody is promoted.
    """
    scores = yearly_scores(attributes, weights, year).select("player_api_id", "weighted_score")
    best = top_k(scores, "weighted_score", k)
    return enrich(players, best, "player_api_id", "inner").select(
        *SELECTED_PLAYERS.fieldNames()
    )


def top_players_by_year(players: DataFrame, attributes: DataFrame, k: int = 20,
                        weights: Mapping[str, float] = STRIKER_WEIGHTS) -> DataFrame:
    """For every year, the ``k`` best-scoring players joined to their profiles."""
    scores = yearly_scores(attributes, weights).select("year", "player_api_id", "weighted_score")
    best = top_k_per_group(scores, ["year"], "weighted_score", k, rank="score_rank")
    profiles = players.select("player_api_id", "player_name")
    return enrich(best, profiles, "player_api_id", "inner").select(
        "year", "player_api_id", "player_name", "weighted_score", F.col("score_rank").cast("int")
    )


def attribute_means(attributes: DataFrame, columns: Sequence[str] = RATING_COLUMNS) -> DataFrame:
    """Per player: the mean of every numeric rating over all snapshots."""
    return group_means(attributes, ["player_api_id"], {c: _rating(c) for c in columns})


def load_raw_players(spark: SparkSession, players_csv: str, attributes_csv: str, staging: str,
                     tables: Mapping[str, str], locations: Mapping[str, str] | None = None) -> dict[str, LoadResult]:
    """Stage the raw players and attribute CSV (all text) as Parquet and replace both tables.

    Attribute shards are bound by header name; a shard whose header does not
    match fails the read.
    """
    out = {}
    for name, path, schema in (("players", players_csv, PLAYERS), ("player_attributes", attributes_csv,
                                                                     PLAYER_ATTRIBUTES)):
        df = read_csv(spark, path)
        stage = f"{staging.rstrip('/')}/{name}"
        write_files(df, stage, "parquet")
        out[name] = load_files(spark, stage, tables[name], schema=schema, location=(locations or {}).get(name))
    return out


def striker_selection(spark: SparkSession, players_csv: str, attributes_csv: str, staging: str,
                      tables: Mapping[str, str], locations: Mapping[str, str] | None = None,
                      year: int = 2016, k: int = 20) -> dict[str, LoadResult]:
    """Load both raw inputs, select the year's top players and replace the selection table.

    ``tables`` names the ``players``, ``player_attributes`` and ``selected``
    tables.  The selection is computed from the loaded raw tables.
    """
    loaded = load_raw_players(spark, players_csv, attributes_csv, staging, tables, locations)
    chosen = select_top_players(spark.table(tables["players"]), spark.table(tables["player_attributes"]), year,
                                k=k)
    stage = f"{staging.rstrip('/')}/selected"
    write_files(chosen, stage, "parquet")
    loaded["selected"] = load_files(spark, stage, tables["selected"], schema=SELECTED_PLAYERS,
                                    location=(locations or {}).get("selected"))
    return loaded


def split_year(date: str | None) -> str | None:
    """Caller-style one-value function: the text before the first '-'."""
    return None if date is None else date.split("-")[0]


def attribute_years_with(attributes: DataFrame, fn=split_year) -> DataFrame:
    """Apply a caller's one-value function to every attribute date."""
    return map_column(attributes.select("id", "date"), "date", fn, "year_text").select("id", "year_text")





# --------------------------------------------------------------------------
# runs over a folder of Parquet tables


def player_year_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return yearly_scores(read_table_file(spark, data_dir, "player_attributes"))


def striker_selection_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_players_by_year(read_table_file(spark, data_dir, "players"),
                               read_table_file(spark, data_dir, "player_attributes"))


def player_attribute_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribute_means(read_table_file(spark, data_dir, "player_attributes"))


def attribute_year_udf_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribute_years_with(read_table_file(spark, data_dir, "player_attributes"))


# --------------------------------------------------------------------------
# DuckDB statements of what the jobs return, over views ``players`` and
# ``player_attributes`` holding the CSV values as text.

YEARLY_SCORES_SQL = r"""
WITH snapshots AS (
  SELECT player_api_id,
         CASE WHEN regexp_full_match(split_part("date", '-', 1), '[0-9]+')
              THEN TRY_CAST(split_part("date", '-', 1) AS INTEGER) END AS year,
         CASE WHEN regexp_full_match(trim(finishing), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
              THEN TRY_CAST(trim(finishing) AS DOUBLE) END AS finishing,
         CASE WHEN regexp_full_match(trim(shot_power), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
              THEN TRY_CAST(trim(shot_power) AS DOUBLE) END AS shot_power,
         CASE WHEN regexp_full_match(trim(acceleration), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
              THEN TRY_CAST(trim(acceleration) AS DOUBLE) END AS acceleration
  FROM player_attributes
), yearly AS (
  SELECT player_api_id, year, AVG(finishing) AS finishing, AVG(shot_power) AS shot_power,
         AVG(acceleration) AS acceleration
  FROM snapshots WHERE year IS NOT NULL GROUP BY player_api_id, year
), scored AS (
  SELECT *, 2 * finishing + shot_power + acceleration AS weighted_score FROM yearly
)
"""

PLAYER_YEAR_SCORES_SQL = YEARLY_SCORES_SQL + "SELECT * FROM scored"

ATTRIBUTE_YEAR_SQL = "SELECT id, split_part(\"date\", '-', 1) AS year_text FROM player_attributes"

# Per-player mean of every rating that reads as a number.
PLAYER_ATTRIBUTE_MEANS_SQL = (
    "SELECT player_api_id, "
    + ", ".join(
        f"AVG(CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
        f"THEN TRY_CAST(trim({c}) AS DOUBLE) END) AS {c}"
        for c in RATING_COLUMNS
    )
    + " FROM player_attributes GROUP BY player_api_id"
)
