"""Flights as a network: delays passed on at an airport, connections, central airports.

Clock times are HHmm numbers as written in the timetable (854 is 08:54, 2400
the end of the day).  A flight lands on the day it departs, or a day later if
its arrival time is the smaller one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.graph import centrality
from rivulet.operators.temporal import join_last_before, join_within
from rivulet.plans.common import read_table_file
from rivulet.plans.flights import TYPED_FLIGHTS_SQL, typed_flights

DAY = 24 * 60


def _minute(clock: str, days_later: Column | int = 0) -> Column:
    """Minutes from 1970 to a clock time on ``date``."""
    time = F.col(clock)
    return (F.unix_date("date") + days_later).cast("long") * DAY + F.floor(time / 100) * 60 + time % 100


def with_minutes(flights: DataFrame) -> DataFrame:
    """Typed flights with ``departs`` and ``lands`` as minutes; a flight without both times never lands."""
    next_day = F.when(F.col("arrival") < F.col("departure"), 1).otherwise(0)
    lands = F.when(F.col("departure").isNotNull(), _minute("arrival", next_day))
    return typed_flights(flights).withColumns({"departs": _minute("departure"), "lands": lands})


def last_landing_delay(flights: DataFrame) -> DataFrame:
    """For each departure: minutes since the last flight landed there, and how late that one was.

    Of several that landed in the same minute the longest delay counts.
    """
    timed = with_minutes(flights)
    landings = (timed.where("lands IS NOT NULL").groupBy(F.col("destination").alias("origin"), F.col("lands").alias("departs"))
                .agg(F.max("arrival_delay").alias("delay")))
    departures = timed.where("departs IS NOT NULL").select(
        "date", "airlines", "flight_number", "origin", "destination", "departure", "departs")
    found = join_last_before(departures, landings, "origin", "departs", DAY)
    return found.select("date", "airlines", "flight_number", "origin", "destination", "departure",
                        (F.col("departs") - F.col("last.departs")).alias("minutes_since_landing"),
                        F.col("last.delay").alias("landed_delay"))


def flight_connections(flights: DataFrame, shortest: int = 45, longest: int = 240) -> DataFrame:
    """Per origin, stopover and destination: pairs of flights with ``shortest`` to ``longest`` minutes to change.

    Flights are counted per minute first.  Pairs of minutes are added up in the
    task that finds them.
    """
    timed = with_minutes(flights.distinct()).where("departs IS NOT NULL AND lands IS NOT NULL")
    arriving = timed.groupBy("origin", F.col("destination").alias("stopover"), "lands").agg(F.count(F.lit(1)).alias("_in"))
    leaving = timed.groupBy(F.col("origin").alias("stopover"), "destination", "departs").agg(F.count(F.lit(1)).alias("_out"))
    pairs = join_within(arriving, leaving, "stopover", "lands", "departs", shortest, longest)
    return pairs.where("origin <> destination").groupBy("origin", "stopover", "destination").agg(
        F.sum(F.col("_in") * F.col("_out")).alias("connections"))


def airport_centrality(flights: DataFrame) -> DataFrame:
    """Airports by PageRank over all flights: an airport is central if central airports fly to it."""
    links = flights.groupBy(F.col("origin").alias("source"), F.col("destination").alias("target")).agg(
        F.count(F.lit(1)).alias("weight"))
    return centrality(links).withColumnRenamed("node", "airport")


# --------------------------------------------------------------------------
# runs over a folder of Parquet tables


def last_landing_delay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return last_landing_delay(read_table_file(spark, data_dir, "flights"))


def flight_connections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return flight_connections(read_table_file(spark, data_dir, "flights"))


def airport_centrality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return airport_centrality(read_table_file(spark, data_dir, "flights"))


# --------------------------------------------------------------------------
# DuckDB statements of what the jobs return, over a view ``flights``.

# Flights with the minutes at which they depart and land.
TIMED_FLIGHTS_SQL = TYPED_FLIGHTS_SQL + """
, timed AS (
  SELECT *, epoch("date") // 60 + departure // 100 * 60 + departure % 100 AS departs,
         CASE WHEN departure IS NOT NULL THEN
           epoch("date") // 60 + arrival // 100 * 60 + arrival % 100 + CASE WHEN arrival < departure THEN 1440 ELSE 0 END
         END AS lands
  FROM typed_flights
)
"""

LAST_LANDING_DELAY_SQL = TIMED_FLIGHTS_SQL + """
, landings AS (SELECT destination, lands, MAX(arrival_delay) AS delay FROM timed WHERE lands IS NOT NULL GROUP BY ALL)
SELECT f."date", f.airlines, f.flight_number, f.origin, f.destination, f.departure,
       CAST(f.departs - l.lands AS BIGINT) AS minutes_since_landing, l.delay AS landed_delay
FROM timed f LEFT JOIN landings l ON l.destination = f.origin AND l.lands =
  (SELECT MAX(lands) FROM landings WHERE destination = f.origin AND lands < f.departs)
WHERE f.departs IS NOT NULL
"""

FLIGHT_CONNECTIONS_SQL = TIMED_FLIGHTS_SQL + """
, once AS (SELECT DISTINCT * FROM timed WHERE departs IS NOT NULL AND lands IS NOT NULL)
SELECT a.origin, a.destination AS stopover, b.destination, COUNT(*) AS connections
FROM once a JOIN once b ON b.origin = a.destination AND b.departs - a.lands BETWEEN 45 AND 240 AND b.destination <> a.origin
GROUP BY ALL
"""
