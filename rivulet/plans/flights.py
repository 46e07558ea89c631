"""Flight and carrier jobs.

Flights arrive as CSV text.  ``load_csv_tables`` reads them with Spark's
type inference: dates become dates and zero-padded clock times become
integers (0854 -> 854).  The statistics jobs apply the
same typing to text columns directly (``typed_flights``), which gives the
same values without an inference pass over the data.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.joins import enrich
from rivulet.operators.ranking import rank_with_running_stats, top_k
from rivulet.plans.common import read_table_file
from rivulet.schemas import AIRLINES_INFERRED, FLIGHTS_DECLARED, FLIGHTS_INFERRED
from rivulet.sinks.tables import LoadResult, load_files, write_files
from rivulet.sources.readers import read_csv


def _typed(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def typed_flights(flights: DataFrame) -> DataFrame:
    """Text flight columns typed as CSV inference types them."""
    return _typed(flights, FLIGHTS_INFERRED)


def typed_airlines(airlines: DataFrame) -> DataFrame:
    """Carrier codes as integers; descriptions unchanged (trailing spaces kept)."""
    return _typed(airlines, AIRLINES_INFERRED)


def load_csv_tables(spark: SparkSession, sources: Mapping[str, str], staging: str,
                    tables: Mapping[str, str], locations: Mapping[str, str] | None = None,
                    infer: bool = True, schemas: Mapping[str, object] | None = None) -> dict[str, LoadResult]:
    """Read each CSV source, stage it as Parquet, then replace its table.

    ``sources`` maps a data set name to its CSV path, ``tables`` to its
    table name.  With ``infer`` the column types are inferred; ``schemas``
    declares them instead (no inference pass).  Returns the rows loaded per
    data set.
    """
    results = {}
    for name, path in sources.items():
        schema = (schemas or {}).get(name)
        df = read_csv(spark, path, infer=infer and schema is None, schema=schema)
        stage = f"{staging.rstrip('/')}/{name}"
        write_files(df, stage, "parquet")
        results[name] = load_files(spark, stage, tables[name], schema=df.schema,
                                   location=(locations or {}).get(name))
    return results


def flights_with_airline(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Flights joined to their carrier's description; unknown carriers drop out."""
    f = typed_flights(flights)
    a = typed_airlines(airlines).withColumnRenamed("code", "airlines")
    joined = enrich(f, a, "airlines", "inner")
    return joined.select("date", "airlines", "flight_number", "origin", "destination", "departure",
                         "arrival", "arrival_delay", "description")


def route_delay_stats(flights: DataFrame) -> DataFrame:
    return typed_flights(flights).groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg("departure_delay").alias("avg_departure_delay"),
        F.avg("arrival_delay").alias("avg_arrival_delay"),
    )


def airline_delay_summary(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Per carrier present in both inputs: flights, flights without departure, mean arrival delay.

    Aggregated before the join, so the join sees one row per carrier.
    """
    per = typed_flights(flights).groupBy("airlines").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("departure").isNull()).alias("no_departure"),
        F.avg("arrival_delay").alias("avg_arrival_delay"),
    )
    a = typed_airlines(airlines).withColumnRenamed("code", "airlines")
    return enrich(per, a, "airlines", "inner").select(
        "airlines", "description", "flights", "no_departure", "avg_arrival_delay"
    )


def top_delayed_flights(flights: DataFrame, airlines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most-delayed flights, then joined to carriers (none promoted)."""
    top = top_k(typed_flights(flights), "arrival_delay", k)
    a = typed_airlines(airlines).withColumnRenamed("code", "airlines")
    joined = enrich(a, top, "airlines", "inner")
    return joined.select("date", "airlines", "flight_number", "origin", "destination", "arrival_delay",
                         "description")


def origin_delay_ranking(flights: DataFrame) -> DataFrame:
    ranked = rank_with_running_stats(
        typed_flights(flights), ["origin"], "departure_delay", rank="delay_rank",
        min_of="departure_delay", max_of="departure_delay", avg_of="departure_delay",
        names=("min_delay", "max_delay", "avg_delay"),
    )
    return ranked.select("origin", "date", "airlines", "flight_number", "departure_delay", "delay_rank",
                         "min_delay", "max_delay", "avg_delay")


def daily_carrier_flights(flights: DataFrame) -> DataFrame:
    return typed_flights(flights).groupBy("date", "airlines").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("departure").isNull()).alias("no_departure"),
    )


def carrier_on_time_share(flights: DataFrame, within_minutes: float = 15.0) -> DataFrame:
    """Per carrier and day: flights, flights with an arrival delay, those
    arriving at most ``within_minutes`` late, and their share of the
    flights with a delay (null when there are none)."""
    typed = typed_flights(flights)
    on_time = F.col("arrival_delay") <= F.lit(within_minutes)
    agg = typed.groupBy("airlines", "date").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count("arrival_delay").alias("arrived"),
        F.count_if(on_time).alias("on_time"),
    )
    return agg.withColumn("on_time_share", F.when(F.col("arrived") > 0, F.col("on_time") / F.col("arrived")))




# --------------------------------------------------------------------------
# runs over a folder of Parquet tables


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table_file(spark, data_dir, "flights"), read_table_file(spark, data_dir, "airlines")


def flights_with_airline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return flights_with_airline(*_inputs(spark, data_dir))


def route_delay_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_delay_stats(_inputs(spark, data_dir)[0])


def airline_delay_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return airline_delay_summary(*_inputs(spark, data_dir))


def top_delayed_flights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_delayed_flights(*_inputs(spark, data_dir))


def origin_delay_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return origin_delay_ranking(_inputs(spark, data_dir)[0])


def daily_carrier_flights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_carrier_flights(_inputs(spark, data_dir)[0])


def carrier_on_time_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return carrier_on_time_share(_inputs(spark, data_dir)[0])


# --------------------------------------------------------------------------
# DuckDB statements of what the jobs return, over views ``flights`` and
# ``airlines`` holding the CSV values as text.

# Flights typed as CSV inference types them.
TYPED_FLIGHTS_SQL = """
WITH typed_flights AS (
  SELECT TRY_CAST("date" AS DATE) AS "date", TRY_CAST(airlines AS INTEGER) AS airlines,
         TRY_CAST(flight_number AS INTEGER) AS flight_number, origin, destination,
         TRY_CAST(departure AS INTEGER) AS departure, TRY_CAST(departure_delay AS DOUBLE) AS departure_delay,
         TRY_CAST(arrival AS INTEGER) AS arrival, TRY_CAST(arrival_delay AS DOUBLE) AS arrival_delay,
         TRY_CAST(air_time AS DOUBLE) AS air_time, TRY_CAST(distance AS DOUBLE) AS distance
  FROM flights
), typed_airlines AS (
  SELECT TRY_CAST(code AS INTEGER) AS code, description FROM airlines
)
"""

FLIGHTS_INFERRED_SQL = TYPED_FLIGHTS_SQL + "SELECT * FROM typed_flights"

FLIGHTS_DECLARED_SQL = """
SELECT TRY_CAST("date" AS DATE) AS "date", airlines, flight_number, origin, destination, departure,
       TRY_CAST(departure_delay AS DOUBLE) AS departure_delay, arrival,
       TRY_CAST(arrival_delay AS DOUBLE) AS arrival_delay, TRY_CAST(air_time AS DOUBLE) AS air_time,
       TRY_CAST(distance AS DOUBLE) AS distance
FROM flights
"""

FLIGHTS_WITH_AIRLINE_SQL = TYPED_FLIGHTS_SQL + """
SELECT f."date", f.airlines, f.flight_number, f.origin, f.destination, f.departure, f.arrival, f.arrival_delay,
       a.description
FROM typed_flights f JOIN typed_airlines a ON f.airlines = a.code
"""

ROUTE_DELAY_STATS_SQL = TYPED_FLIGHTS_SQL + """
SELECT origin, destination, COUNT(*) AS flights, AVG(departure_delay) AS avg_departure_delay,
       AVG(arrival_delay) AS avg_arrival_delay
FROM typed_flights GROUP BY origin, destination
"""

AIRLINE_DELAY_SUMMARY_SQL = TYPED_FLIGHTS_SQL + """
SELECT f.airlines, a.description, COUNT(*) AS flights, COUNT(*) FILTER (WHERE f.departure IS NULL) AS no_departure,
       AVG(f.arrival_delay) AS avg_arrival_delay
FROM typed_flights f JOIN typed_airlines a ON f.airlines = a.code
GROUP BY f.airlines, a.description
"""

DAILY_CARRIER_FLIGHTS_SQL = TYPED_FLIGHTS_SQL + """
SELECT "date", airlines, COUNT(*) AS flights, COUNT(*) FILTER (WHERE departure IS NULL) AS no_departure
FROM typed_flights GROUP BY "date", airlines
"""

# Ranks among equal delays are free; the statement fixes them arbitrarily.
ORIGIN_DELAY_RANKING_SQL = TYPED_FLIGHTS_SQL + """
SELECT origin, "date", airlines, flight_number, departure_delay,
       CAST(ROW_NUMBER() OVER (PARTITION BY origin ORDER BY departure_delay DESC NULLS LAST) AS INTEGER)
         AS delay_rank,
       MIN(departure_delay) OVER w AS min_delay, MAX(departure_delay) OVER w AS max_delay,
       AVG(departure_delay) OVER w AS avg_delay
FROM typed_flights
WINDOW w AS (PARTITION BY origin ORDER BY departure_delay DESC NULLS LAST
             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

CARRIER_ON_TIME_SHARE_SQL = TYPED_FLIGHTS_SQL + """
SELECT airlines, "date", COUNT(*) AS flights, COUNT(arrival_delay) AS arrived,
       COUNT(*) FILTER (WHERE arrival_delay <= 15) AS on_time,
       CASE WHEN COUNT(arrival_delay) > 0
            THEN (COUNT(*) FILTER (WHERE arrival_delay <= 15)) / COUNT(arrival_delay) END AS on_time_share
FROM typed_flights GROUP BY airlines, "date"
"""
