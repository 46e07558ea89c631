"""Bike-trip jobs: the balance of bikes at stations, and materialised query
results that are reused while their input is unchanged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.operators.temporal import last_before
from rivulet.plans.common import read_table_file, start
from rivulet.sinks.tables import materialize

# Any n trips.
TRIP_SAMPLE_SQL = "SELECT * FROM bike_trips LIMIT {n}"
# The n trips with the smallest trip_id.
TRIP_SAMPLE_ORDERED_SQL = "SELECT * FROM bike_trips ORDER BY trip_id LIMIT {n}"
# Trips and mean duration per start station.
STATION_TRIPS_SQL = """
SELECT start_station_id, start_station_name, COUNT(*) AS trips, AVG(duration_minutes) AS avg_duration_minutes
FROM bike_trips GROUP BY start_station_id, start_station_name
"""

# Bikes taken and returned per station and hour, and the running balance.
STATION_BALANCE_SQL = """
WITH moves AS (
  SELECT start_station_id AS station_id, date_trunc('hour', start_time) AS hour, 1 AS taken, 0 AS returned FROM bike_trips
  UNION ALL
  SELECT end_station_id, date_trunc('hour', start_time + to_minutes(duration_minutes)), 0, 1
  FROM bike_trips WHERE end_station_id IS NOT NULL
), hours AS (
  SELECT station_id, hour, SUM(taken)::BIGINT AS taken, SUM(returned)::BIGINT AS returned FROM moves GROUP BY ALL
)
SELECT *, (SUM(returned - taken) OVER (PARTITION BY station_id ORDER BY hour))::BIGINT AS balance FROM hours
"""

# Bikes that began a trip elsewhere than they ended the one before.
BIKE_RELOCATIONS_SQL = """
WITH moves AS (
  SELECT LAG(end_station_id) OVER (PARTITION BY bike_id ORDER BY start_time, trip_id) AS from_station_id,
         start_station_id AS to_station_id
  FROM bike_trips
)
SELECT *, COUNT(*) AS relocations FROM moves WHERE from_station_id <> to_station_id GROUP BY ALL
"""


def sample_table(spark: SparkSession, trips: DataFrame, n: int = 100, ordered: bool = False,
                 location: str | None = None, reuse: bool = True) -> DataFrame:
    """Materialise ``n`` trips as a result table and return it read back."""
    sql = (TRIP_SAMPLE_ORDERED_SQL if ordered else TRIP_SAMPLE_SQL).format(n=int(n))
    name, _ = materialize(spark, sql, {"bike_trips": trips}, "trip_sample", location, reuse)
    return spark.table(name)


def reuse_result(spark: SparkSession, trips: DataFrame, sql: str = STATION_TRIPS_SQL,
                 location: str | None = None) -> DataFrame:
    """Run ``sql`` with result reuse; one row: the result table and input bytes read."""
    name, read = materialize(spark, sql, {"bike_trips": trips}, "station_trips", location)
    return spark.createDataFrame([(name, read)], "result_table string, input_bytes bigint")


def station_trips(spark: SparkSession, trips: DataFrame, location: str | None = None) -> DataFrame:
    """Trips and mean duration per start station, from the reusable stored result."""
    name, _ = materialize(spark, STATION_TRIPS_SQL, {"bike_trips": trips}, "station_trip_stats", location)
    return spark.table(name)


def station_balance(trips: DataFrame) -> DataFrame:
    """Per station and hour with traffic: bikes taken, bikes returned, and the running balance of the two.

    Trips are counted per station and hour first; the running sum sees only those counts.
    """
    end = F.timestamp_micros(F.unix_micros("start_time") + F.col("duration_minutes") * 60_000_000)

    def move(station: str, time: Column, taken: int, returned: int) -> Column:
        return F.struct(F.col(station).alias("station_id"), F.date_trunc("hour", time).alias("hour"),
                        F.lit(taken).alias("taken"), F.lit(returned).alias("returned"))

    moves = trips.select(F.inline(F.array(move("start_station_id", F.col("start_time"), 1, 0),
                                          move("end_station_id", end, 0, 1)))).where("station_id IS NOT NULL")
    hours = moves.groupBy("station_id", "hour").agg(F.sum("taken").alias("taken"), F.sum("returned").alias("returned"))
    so_far = Window.partitionBy("station_id").orderBy("hour")
    return hours.withColumn("balance", F.sum(F.col("returned") - F.col("taken")).over(so_far))


def bike_relocations(trips: DataFrame) -> DataFrame:
    """Per pair of stations: bikes that ended a trip at the first and began the next at the other.

    A bike that was not returned may be anywhere, so its next trip counts for nothing.
    """
    ended = F.struct("start_time", "trip_id", "end_station_id")
    moves = last_before(trips.select("bike_id", "start_time", "trip_id", "start_station_id", "end_station_id"), ["bike_id"],
                        F.date_trunc("month", "start_time"), ["start_time", "trip_id"], ended, "previous")
    return (moves.select(F.col("previous.end_station_id").alias("from_station_id"), F.col("start_station_id").alias("to_station_id"))
            .where("from_station_id <> to_station_id").groupBy("from_station_id", "to_station_id")
            .agg(F.count(F.lit(1)).alias("relocations")))


def bike_relocations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bike_relocations(read_table_file(spark, data_dir, "bike_trips"))


def station_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_balance(read_table_file(spark, data_dir, "bike_trips"))


def trip_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out, _ = start(spark, "trip_sample")
    return sample_table(spark, read_table_file(spark, data_dir, "bike_trips"), 100, False, out)


def trip_sample_ordered_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out, _ = start(spark, "trip_sample")
    return sample_table(spark, read_table_file(spark, data_dir, "bike_trips"), 100, True, out)


def station_trip_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out, _ = start(spark, "station_trip_stats")
    return station_trips(spark, read_table_file(spark, data_dir, "bike_trips"), out)


def query_result_reuse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out, _ = start(spark, "query_result_reuse")
    return reuse_result(spark, read_table_file(spark, data_dir, "bike_trips"), location=out)
