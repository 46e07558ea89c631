"""Streaming ride jobs: day-partitioned ingest and per-minute status counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rivulet.operators.records import accepted, rejected
from rivulet.plans.common import start
from rivulet.plans.rides import RAW_COLUMNS, parse_rides, pickups
from rivulet.schemas import RIDE_POINT_BY_DAY, struct
from rivulet.streaming.common import (
    added_counts_stream,
    append_files,
    append_stream,
    current_result_stream,
    run_to_end,
    stream_table_files,
)

LINES = struct(("line_id", T.LongType()), ("file_name", T.StringType()), ("line", T.StringType()))
STATUS_PER_MINUTE = struct(("minute", T.TimestampType()), ("ride_status", T.StringType()), ("points", T.LongType()))

PICKUP_DEMAND = struct(("hour", T.TimestampType()), ("lat_cell", T.LongType()), ("lng_cell", T.LongType()),
                       ("pickups", T.LongType()))

RIDE_MATCH = struct(("ride_id", T.StringType()), *[
    (f"{side}_{field}", kind) for side in ("pickup", "dropoff")
    for field, kind in (("time", T.TimestampType()), ("latitude", T.DoubleType()), ("longitude", T.DoubleType()))])
RIDE_DAY = struct(("ride_id", T.StringType()), ("day", T.TimestampType()), ("last_time", T.TimestampType()), ("point_idx", T.LongType()),
                  ("latitude", T.DoubleType()), ("longitude", T.DoubleType()), ("ended", T.BooleanType()))
# Points further behind the newest one may be ignored.
MOST_LATE = "24 hours"


def ingest_ride_stream(lines: DataFrame, table: str, location: str, checkpoint: str,
                       quarantine: str | None = None, available_now: bool = True) -> list[StreamingQuery]:
    """Append accepted ride points, partitioned by UTC day, as files land."""
    parsed = parse_rides(lines)
    queries = [append_stream(accepted(parsed), table, RIDE_POINT_BY_DAY, f"{checkpoint}/table", location,
                             ["event_date"], available_now)]
    if quarantine:
        cols = [c for c in RAW_COLUMNS if c in lines.columns]
        queries.append(append_files(rejected(parsed, cols), quarantine, f"{checkpoint}/quarantine", available_now))
    return queries


def status_per_minute_stream(lines: DataFrame, table: str, location: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Keep per-minute, per-status point counts current; late points count."""
    pts = accepted(parse_rides(lines)).where(F.col("timestamp").isNotNull())
    agg = pts.groupBy(F.window("timestamp", "60 seconds").alias("w"), "ride_status").agg(
        F.count(F.lit(1)).alias("points")
    )
    out = agg.select(F.col("w.start").alias("minute"), "ride_status", "points")
    return current_result_stream(out, ["minute", "ride_status"], table, STATUS_PER_MINUTE, checkpoint, location, available_now)


def pickup_demand_stream(lines: DataFrame, view: str, location: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep current the rides picked up per UTC hour and map cell of a hundredth of a degree.

    A ride counts once in an hour and cell, however often and late its lines arrive.
    """
    keys = ["hour", "lat_cell", "lng_cell"]
    rides = pickups(lines).select("ride_id", F.date_trunc("hour", "timestamp").alias("hour"), "lat_cell", "lng_cell")
    return added_counts_stream(
        rides.dropDuplicates(), lambda rows: rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("pickups")),
        view, PICKUP_DEMAND, checkpoint, location,
        f"SELECT {', '.join(keys)}, sum(pickups) AS pickups FROM {{table}} GROUP BY {', '.join(keys)}", available_now)


def _distinct_points(lines: DataFrame, *status: str) -> DataFrame:
    """Accepted points with a ride and a time, each text once; points over a day behind the newest may be ignored."""
    points = accepted(parse_rides(lines)).where("ride_id IS NOT NULL AND timestamp IS NOT NULL")
    if status:
        points = points.where(F.col("ride_status").isin(*status))
    return points.withWatermark("timestamp", MOST_LATE)


def match_rides_stream(lines: DataFrame, table: str, location: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each pickup with every dropoff of its ride within 24 hours, whichever arrives first.

    Lines of equal text count once.  Both sides are held until the watermark, a
    day behind the newest point, has passed all that could match them.
    """
    def side(status: str) -> DataFrame:
        once = _distinct_points(lines, status).dropDuplicates(["line", "timestamp"])
        return once.select(F.col("ride_id").alias(f"{status}_ride"), F.col("timestamp").alias(f"{status}_time"),
                           F.col("latitude").alias(f"{status}_latitude"), F.col("longitude").alias(f"{status}_longitude"))

    matched = side("pickup").join(side("dropoff"), F.expr(
        "pickup_ride = dropoff_ride AND dropoff_time >= pickup_time AND dropoff_time <= pickup_time + INTERVAL 24 HOURS"))
    return append_stream(matched.withColumnRenamed("pickup_ride", "ride_id"), table, RIDE_MATCH, checkpoint, location,
                         available_now=available_now)


def silent_rides_stream(lines: DataFrame, view: str, location: str, checkpoint: str, minutes: int = 15,
                        available_now: bool = True) -> StreamingQuery:
    """Keep current the rides without a dropoff whose last point is ``minutes`` or more behind the newest of all.

    Late points and dropoffs count.  The last point is kept for each ride and
    day, so that the state of past days can be dropped.
    """
    last = F.max(F.struct("timestamp", "point_idx", "latitude", "longitude"))
    days = _distinct_points(lines).groupBy("ride_id", F.window("timestamp", "1 day").alias("w")).agg(
        last.alias("last"), F.max(F.coalesce(F.col("ride_status") == "dropoff", F.lit(False))).alias("ended"))
    days = days.select("ride_id", F.col("w.start").alias("day"), "last.*", "ended").withColumnRenamed("timestamp", "last_time")
    spark = lines.sparkSession
    query = current_result_stream(days, ["ride_id", "day"], f"{view}_days", RIDE_DAY, checkpoint, location, available_now)
    spark.sql(f"""
        CREATE VIEW IF NOT EXISTS {view} AS
        SELECT ride_id, last.last_time, last.latitude, last.longitude FROM (
          SELECT ride_id, max(struct(last_time, point_idx, latitude, longitude)) AS last, max(ended) AS ended
          FROM {view}_days GROUP BY ride_id)
        WHERE NOT ended AND last.last_time <= (SELECT max(last_time) FROM {view}_days) - INTERVAL {int(minutes)} MINUTES""")
    return query


# --------------------------------------------------------------------------
# runs over a folder of Parquet tables


def ride_ingest_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out, tag = start(spark, "ride_ingest_stream")
    table = f"rivulet_ride_points_stream_{tag}"
    src = stream_table_files(spark, data_dir, "ride_point_lines", LINES)
    run_to_end(*ingest_ride_stream(src, table, f"{out}/table", f"{out}/checkpoint", f"{out}/quarantine"))
    return spark.table(table)


def ride_status_per_minute_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out, tag = start(spark, "ride_status_per_minute_stream")
    table = f"rivulet_ride_status_per_minute_{tag}"
    src = stream_table_files(spark, data_dir, "ride_point_lines", LINES)
    run_to_end(status_per_minute_stream(src, table, f"{out}/table", f"{out}/checkpoint"))
    return spark.table(table)
