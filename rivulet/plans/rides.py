"""Ride-point jobs.

Ride points arrive as headerless comma-separated lines: ride_id, point_idx,
latitude, longitude, timestamp, meter_reading, meter_increment,
ride_status, passenger_count.  Lines are split at every comma with no
quoting or trimming; a line is rejected when it is empty or a non-empty
field does not fit its type.  Accepted points are stored by the UTC date of
their timestamp (``event_date``), so a point at 23:30 -05:00 lands on the
next UTC day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.records import records_to_json
from rivulet.operators.aggregate import approx_distinct, count_per_window
from rivulet.operators.graph import connected
from rivulet.operators.records import accepted, keep_raw_for_rejects, parse_delimited, rejected, split_fields
from rivulet.plans.common import read_table_file, start
from rivulet.session import shared_dir, use_utc
from rivulet.schemas import RIDE_FIELDS, RIDE_POINT, RIDE_POINT_BY_DAY
from rivulet.sinks.tables import LoadResult, fan_out, write_files, write_table

RAW_COLUMNS = ["line_id", "file_name", "line"]
EARTH_RADIUS_KM = 6371.0


def parse_rides(lines: DataFrame, source: str = "line") -> DataFrame:
    """Typed ride fields, ``event_date`` and ``_error`` for every line."""
    use_utc(lines.sparkSession)
    parsed = parse_delimited(lines, RIDE_POINT, source=source)
    return parsed.withColumn("event_date", F.to_date("timestamp"))


def ride_points(lines: DataFrame) -> DataFrame:
    """Accepted ride points with ``event_date``."""
    return accepted(parse_rides(lines)).select(*RIDE_POINT_BY_DAY.fieldNames())


def ingest_rides(lines: DataFrame, table: str, location: str | None = None,
                 quarantine: str | None = None) -> LoadResult:
    """Append accepted points to the day-partitioned ride table.

    Rejected lines go to ``quarantine`` with a reason.  Appending has no
    key: a rerun adds the rows again (the streaming ingest avoids that by
    resuming from its checkpoint).
    """
    parsed = parse_rides(lines)
    cols = [c for c in RAW_COLUMNS if c in lines.columns]
    branches = [lambda p: write_table(accepted(p), table, RIDE_POINT_BY_DAY, "append", location, ["event_date"])]
    if quarantine:
        branches.append(lambda p: write_files(rejected(p, cols), quarantine))
    return fan_out(keep_raw_for_rejects(parsed, ["line"]), branches)[0]


def ride_rejects(lines: DataFrame) -> DataFrame:
    cols = [c for c in RAW_COLUMNS if c in lines.columns]
    return rejected(parse_rides(lines), cols)


def ride_lines_to_json(lines: DataFrame) -> DataFrame:
    """Each line as one compact JSON object of named string fields."""
    return lines.select("line_id", records_to_json(split_fields("line", RIDE_FIELDS)).alias("json"))


def ride_summary(lines: DataFrame) -> DataFrame:
    """Per ride: distinct points, first and last time, largest meter and passengers."""
    return ride_points(lines).groupBy("ride_id").agg(
        F.count_distinct("point_idx").alias("points"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.max("meter_reading").alias("max_meter_reading"),
        F.max("passenger_count").alias("max_passenger_count"),
    )


def ride_last_point(lines: DataFrame) -> DataFrame:
    """The point with the largest point_idx of every ride.

    A ``max`` over a struct led by point_idx: an ordinary aggregate with
    map-side partial results, so a long ride is not gathered in one task.
    """
    pts = ride_points(lines).where(F.col("ride_id").isNotNull() & F.col("point_idx").isNotNull())
    rest = [f for f in RIDE_FIELDS if f != "ride_id"]
    best = pts.groupBy("ride_id").agg(F.max(F.struct(*rest)).alias("_p"))
    return best.select("ride_id", *[F.col(f"_p.{f}").alias(f) for f in rest])


def ride_points_per_day(lines: DataFrame) -> DataFrame:
    return ride_points(lines).groupBy("event_date", "ride_status").agg(F.count(F.lit(1)).alias("points"))


def ride_status_per_minute(lines: DataFrame, seconds: int = 60) -> DataFrame:
    counts = count_per_window(ride_points(lines), "timestamp", seconds, ["ride_status"], out="points")
    return counts.select(F.col("window.start").alias("minute"), "ride_status", "points")


def daily_rides(lines: DataFrame, rsd: float = 0.02) -> DataFrame:
    pts = ride_points(lines).where(F.col("timestamp").isNotNull())
    return approx_distinct(pts, ["event_date"], "ride_id", "rides", rsd)


def ride_speed_outliers(lines: DataFrame, limit_kmh: float = 100.0) -> DataFrame:
    """Points that are farther from their ride's previous point than ``limit_kmh`` allows in the time between.

    Lines equal in ride, index, place and time are one point.  A ride's points
    are compared within each day, the first of a day with the last of the day
    before, so a very long ride is not one task.
    """
    order = ["timestamp", "point_idx", "latitude", "longitude"]
    points = (accepted(parse_rides(lines)).dropna(subset=["ride_id", *order])
              .where("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")
              .groupBy("ride_id", *order).agg(F.min("line_id").alias("line_id")).withColumn("_day", F.to_date("timestamp")))
    point = F.struct(*order)
    last = points.groupBy("ride_id", "_day").agg(F.max(point).alias("_last"))
    before = last.select("ride_id", "_day", F.lag("_last").over(Window.partitionBy("ride_id").orderBy("_day")).alias("_before"))
    previous = F.lag(point).over(Window.partitionBy("ride_id", "_day").orderBy(*order))
    pairs = (points.withColumn("_previous", previous).join(before, ["ride_id", "_day"])
             .withColumn("_previous", F.coalesce("_previous", "_before")).where("_previous IS NOT NULL"))
    micros = F.unix_micros("timestamp") - F.unix_micros("_previous.timestamp")
    a, b = F.radians("_previous.latitude"), F.radians("latitude")
    half = (F.pow(F.sin((b - a) / 2), 2)
            + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(F.col("longitude") - F.col("_previous.longitude")) / 2), 2))
    moved = pairs.withColumns({"distance_km": 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(half))),
                               "seconds": micros / 1e6})
    return moved.where(F.col("distance_km") > limit_kmh * F.col("seconds") / 3600).select(
        "line_id", "ride_id", "point_idx", "timestamp", "distance_km", "seconds",
        F.when(F.col("seconds") > 0, F.col("distance_km") * 3600 / F.col("seconds")).alias("speed_kmh"))


def pickups(lines: DataFrame) -> DataFrame:
    """Pickups with a place: ride_id, timestamp and the map cell of a hundredth of a degree."""
    def cell(field: str) -> Column:
        # from the written decimals: as a double, 40.58 times 100 would fall below 4058
        text = F.get(F.split("line", ","), RIDE_FIELDS.index(field))
        return (F.floor(text.cast("decimal(38,30)"), F.lit(2)) * 100).cast("bigint")

    return (accepted(parse_rides(lines)).where("ride_status = 'pickup' AND ride_id IS NOT NULL AND timestamp IS NOT NULL")
            .where("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")
            .select("ride_id", "timestamp", cell("latitude").alias("lat_cell"), cell("longitude").alias("lng_cell")))


def pickup_hotspots(lines: DataFrame, times_mean: float = 1.5) -> DataFrame:
    """Areas of neighbouring map cells in which rides are picked up unusually often, whatever their shape.

    A cell is dense if it and its eight neighbours have ``times_mean`` times the
    mean of that sum.  Dense cells that touch belong to one hotspot, named by
    its smallest cell.
    """
    shared_dir(lines.sparkSession)
    cells = pickups(lines).groupBy("lat_cell", "lng_cell").agg(F.count_distinct("ride_id").alias("pickups")).checkpoint()
    # each cell hands its pickups to its neighbours and itself
    steps = F.array(*[F.struct(F.lit(i).alias("lat"), F.lit(j).alias("lng")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    around = cells.withColumn("step", F.explode(steps))
    nearby = around.groupBy((F.col("lat_cell") + F.col("step.lat")).alias("lat_cell"),
                            (F.col("lng_cell") + F.col("step.lng")).alias("lng_cell")).agg(F.sum("pickups").alias("density"))
    density = cells.join(nearby, ["lat_cell", "lng_cell"])
    mean = density.agg(F.avg("density")).first()[0]
    dense = density.where(F.col("density") >= times_mean * F.lit(mean)).select(
        F.struct("lat_cell", "lng_cell").alias("node"), "pickups").checkpoint()
    links = dense.withColumn("step", F.explode(steps)).select(F.col("node").alias("a"), F.struct(
        (F.col("node.lat_cell") + F.col("step.lat")).alias("lat_cell"), (F.col("node.lng_cell") + F.col("step.lng")).alias("lng_cell")).alias("b"))
    areas = connected(dense.select("node"), links.join(dense.select(F.col("node").alias("b")), "b"))
    found = dense.join(areas, "node")
    total = found.groupBy("root").agg(F.sum("pickups").alias("hotspot_pickups"))
    return found.join(total, "root").select(
        "node.lat_cell", "node.lng_cell", "pickups", F.col("root.lat_cell").alias("hotspot_lat_cell"),
        F.col("root.lng_cell").alias("hotspot_lng_cell"), "hotspot_pickups")


def ride_fares(lines: DataFrame) -> DataFrame:
    """Per ride: pickup and dropoff time, minutes between them, and the fare
    as the dropoff meter reading less the pickup meter reading.

    Conditional minima and maxima only, so partial results combine on the
    map side however many points a ride has.
    """
    pts = ride_points(lines).where(F.col("ride_id").isNotNull())
    pickup = F.col("ride_status") == "pickup"
    dropoff = F.col("ride_status") == "dropoff"
    agg = pts.groupBy("ride_id").agg(
        F.count(F.lit(1)).alias("points"),
        F.min(F.when(pickup, F.col("timestamp"))).alias("pickup_time"),
        F.max(F.when(dropoff, F.col("timestamp"))).alias("dropoff_time"),
        F.min(F.when(pickup, F.col("meter_reading"))).alias("_meter_start"),
        F.max(F.when(dropoff, F.col("meter_reading"))).alias("_meter_end"),
    )
    return agg.select(
        "ride_id", "points", "pickup_time", "dropoff_time",
        ((F.unix_micros("dropoff_time") - F.unix_micros("pickup_time")) / 60e6).alias("duration_minutes"),
        (F.col("_meter_end") - F.col("_meter_start")).alias("fare"),
    )


# --------------------------------------------------------------------------
# runs over a folder of Parquet tables


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_file(spark, data_dir, "ride_point_lines")


def ride_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out, tag = start(spark, "ride_ingest")
    res = ingest_rides(_lines(spark, data_dir), f"rivulet_ride_points_{tag}", f"{out}/ride_points",
                       f"{out}/quarantine")
    return spark.table(res.table)


def ride_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out, _ = start(spark, "ride_quarantine")
    write_files(ride_rejects(_lines(spark, data_dir)), f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def ride_lines_to_json_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ride_lines_to_json(_lines(spark, data_dir))


def ride_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ride_summary(_lines(spark, data_dir))


def ride_last_point_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ride_last_point(_lines(spark, data_dir))


def ride_points_per_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ride_points_per_day(_lines(spark, data_dir))


def ride_status_per_minute_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ride_status_per_minute(_lines(spark, data_dir))


def daily_rides_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_rides(_lines(spark, data_dir))


def ride_speed_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ride_speed_outliers(read_table_file(spark, data_dir, "ride_point_lines"))


def pickup_hotspots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pickup_hotspots(_lines(spark, data_dir))


def ride_fares_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ride_fares(_lines(spark, data_dir))


# --------------------------------------------------------------------------
# DuckDB statements of what the jobs return, over a view ``ride_point_lines``.

# Every line split into its nine fields, typed, and whether it is accepted.
RIDE_RECORDS_SQL = r"""
WITH parts AS (
  SELECT line_id, file_name, line, string_split(line, ',') AS f FROM ride_point_lines
), texts AS (
  SELECT line_id, file_name, line,
         NULLIF(f[1], '') AS ride_id, NULLIF(f[2], '') AS point_idx_t, NULLIF(f[3], '') AS latitude_t,
         NULLIF(f[4], '') AS longitude_t, NULLIF(f[5], '') AS timestamp_t, NULLIF(f[6], '') AS meter_reading_t,
         NULLIF(f[7], '') AS meter_increment_t, NULLIF(f[8], '') AS ride_status,
         NULLIF(f[9], '') AS passenger_count_t
  FROM parts
), typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(point_idx_t, '[+-]?[0-9]+') THEN TRY_CAST(point_idx_t AS BIGINT) END AS point_idx,
         CASE WHEN regexp_full_match(latitude_t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
              THEN TRY_CAST(latitude_t AS DOUBLE) END AS latitude,
         CASE WHEN regexp_full_match(longitude_t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
              THEN TRY_CAST(longitude_t AS DOUBLE) END AS longitude,
         CASE WHEN regexp_full_match(timestamp_t,
                '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})')
              THEN make_timestamp(CAST(epoch_us(TRY_CAST(timestamp_t AS TIMESTAMPTZ)) AS BIGINT)) END AS "timestamp",
         CASE WHEN regexp_full_match(meter_reading_t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
              THEN TRY_CAST(meter_reading_t AS DOUBLE) END AS meter_reading,
         CASE WHEN regexp_full_match(meter_increment_t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
              THEN TRY_CAST(meter_increment_t AS DOUBLE) END AS meter_increment,
         CASE WHEN regexp_full_match(passenger_count_t, '[+-]?[0-9]+')
              THEN TRY_CAST(passenger_count_t AS BIGINT) END AS passenger_count
  FROM texts
), rides AS (
  SELECT *,
         line <> '' AND (point_idx_t IS NULL OR point_idx IS NOT NULL)
           AND (latitude_t IS NULL OR latitude IS NOT NULL) AND (longitude_t IS NULL OR longitude IS NOT NULL)
           AND (timestamp_t IS NULL OR "timestamp" IS NOT NULL)
           AND (meter_reading_t IS NULL OR meter_reading IS NOT NULL)
           AND (meter_increment_t IS NULL OR meter_increment IS NOT NULL)
           AND (passenger_count_t IS NULL OR passenger_count IS NOT NULL) AS accepted
  FROM typed
), points AS (
  SELECT *, CAST("timestamp" AS DATE) AS event_date FROM rides WHERE accepted
)
"""

RIDE_POINTS_SQL = RIDE_RECORDS_SQL + """
SELECT ride_id, point_idx, latitude, longitude, "timestamp", meter_reading, meter_increment, ride_status,
       passenger_count, event_date
FROM points
"""

RIDE_QUARANTINE_SQL = RIDE_RECORDS_SQL + """
SELECT line_id, file_name, line FROM rides WHERE NOT accepted
"""

RIDE_SUMMARY_SQL = RIDE_RECORDS_SQL + """
SELECT ride_id, COUNT(DISTINCT point_idx) AS points, MIN("timestamp") AS first_time, MAX("timestamp") AS last_time,
       MAX(meter_reading) AS max_meter_reading, MAX(passenger_count) AS max_passenger_count
FROM points GROUP BY ride_id
"""

RIDE_POINTS_PER_DAY_SQL = RIDE_RECORDS_SQL + """
SELECT event_date, ride_status, COUNT(*) AS points FROM points GROUP BY event_date, ride_status
"""

RIDE_STATUS_PER_MINUTE_SQL = RIDE_RECORDS_SQL + """
SELECT date_trunc('minute', "timestamp") AS minute, ride_status, COUNT(*) AS points
FROM points WHERE "timestamp" IS NOT NULL GROUP BY 1, ride_status
"""

RIDE_DAILY_RIDES_SQL = RIDE_RECORDS_SQL + """
SELECT event_date, COUNT(DISTINCT ride_id) AS rides FROM points WHERE "timestamp" IS NOT NULL GROUP BY event_date
"""

RIDE_LINES_TO_JSON_SQL = r"""
WITH parts AS (SELECT line_id, string_split(line, ',') AS f FROM ride_point_lines)
SELECT line_id,
       '{' || array_to_string(list_filter([
         CASE WHEN len(f) >= 1 THEN '"ride_id":' || to_json(f[1])::VARCHAR END,
         CASE WHEN len(f) >= 2 THEN '"point_idx":' || to_json(f[2])::VARCHAR END,
         CASE WHEN len(f) >= 3 THEN '"latitude":' || to_json(f[3])::VARCHAR END,
         CASE WHEN len(f) >= 4 THEN '"longitude":' || to_json(f[4])::VARCHAR END,
         CASE WHEN len(f) >= 5 THEN '"timestamp":' || to_json(f[5])::VARCHAR END,
         CASE WHEN len(f) >= 6 THEN '"meter_reading":' || to_json(f[6])::VARCHAR END,
         CASE WHEN len(f) >= 7 THEN '"meter_increment":' || to_json(f[7])::VARCHAR END,
         CASE WHEN len(f) >= 8 THEN '"ride_status":' || to_json(f[8])::VARCHAR END,
         CASE WHEN len(f) >= 9 THEN '"passenger_count":' || to_json(f[9])::VARCHAR END
       ], lambda x: x IS NOT NULL), ',') || '}' AS json
FROM parts
"""

RIDE_FARES_SQL = RIDE_RECORDS_SQL + """
, per_ride AS (
  SELECT ride_id, COUNT(*) AS points,
         MIN("timestamp") FILTER (WHERE ride_status = 'pickup') AS pickup_time,
         MAX("timestamp") FILTER (WHERE ride_status = 'dropoff') AS dropoff_time,
         MIN(meter_reading) FILTER (WHERE ride_status = 'pickup') AS meter_start,
         MAX(meter_reading) FILTER (WHERE ride_status = 'dropoff') AS meter_end
  FROM points WHERE ride_id IS NOT NULL GROUP BY ride_id
)
SELECT ride_id, points, pickup_time, dropoff_time,
       (epoch_us(dropoff_time) - epoch_us(pickup_time)) / 60e6 AS duration_minutes,
       meter_end - meter_start AS fare
FROM per_ride
"""

# Rides picked up per UTC hour and cell of a hundredth of a degree.
PICKUP_DEMAND_SQL = RIDE_RECORDS_SQL + """
SELECT date_trunc('hour', "timestamp") AS hour,
       CAST(floor(CAST(latitude_t AS DECIMAL(30, 20)) * 100) AS BIGINT) AS lat_cell,
       CAST(floor(CAST(longitude_t AS DECIMAL(30, 20)) * 100) AS BIGINT) AS lng_cell,
       COUNT(DISTINCT ride_id) AS pickups
FROM points
WHERE ride_status = 'pickup' AND ride_id IS NOT NULL AND "timestamp" IS NOT NULL
  AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
GROUP BY 1, 2, 3
"""

# Each pickup with every dropoff of its ride within 24 hours; lines of equal text count once.
RIDE_MATCHES_SQL = RIDE_RECORDS_SQL + """
, once AS (SELECT DISTINCT line, ride_id, "timestamp", latitude, longitude, ride_status FROM points WHERE "timestamp" IS NOT NULL)
SELECT ride_id, p."timestamp" AS pickup_time, p.latitude AS pickup_latitude, p.longitude AS pickup_longitude,
       d."timestamp" AS dropoff_time, d.latitude AS dropoff_latitude, d.longitude AS dropoff_longitude
FROM once p JOIN once d USING (ride_id)
WHERE p.ride_status = 'pickup' AND d.ride_status = 'dropoff'
  AND d."timestamp" BETWEEN p."timestamp" AND p."timestamp" + INTERVAL 24 HOURS
"""

# Rides without a dropoff whose last point is 15 minutes or more behind the newest of all.
SILENT_RIDES_SQL = RIDE_RECORDS_SQL + """
, located AS (SELECT * FROM points WHERE ride_id IS NOT NULL AND "timestamp" IS NOT NULL),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY "timestamp" DESC, point_idx DESC NULLS LAST,
                               latitude DESC NULLS LAST, longitude DESC NULLS LAST) AS place,
         COALESCE(bool_or(ride_status = 'dropoff') OVER (PARTITION BY ride_id), false) AS ended
  FROM located
)
SELECT ride_id, "timestamp" AS last_time, latitude, longitude FROM ordered
WHERE place = 1 AND NOT ended AND "timestamp" <= (SELECT max("timestamp") FROM located) - INTERVAL 15 MINUTES
"""
