"""What stands out in the access log: unusual minutes, paths that visitors follow, users over spans of days."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions.time import parse_iso_instant
from rivulet.operators.aggregate import count_per_window
from rivulet.operators.temporal import last_before
from rivulet.plans.common import read_table_file, start
from rivulet.plans.logs import LOG_RECORDS_SQL, access_records
from rivulet.schemas import struct
from rivulet.session import shared_dir
from rivulet.sinks.tables import write_table

USERS_PER_DAY = struct(("day", T.DateType()), ("users", T.BinaryType()))
# Registers of a user sketch: 2^14, for a standard error of 0.8 %.
_SKETCH_SIZE = 14


def traffic_anomalies(lines: DataFrame, times: float = 6.0) -> DataFrame:
    """Every minute of the days in the log with its page views, and whether they are unusual for the hour.

    Minutes without views count as 0.  The usual views of an hour of the day are
    the median over its minutes on all days; minutes further from it than
    ``times`` the median distance (at least 1) are unusual.  Medians keep the
    spikes themselves from raising the bar.
    """
    counts = count_per_window(access_records(lines, strict=True, with_time=True), "event_time", 60).select(
        F.col("window.start").alias("minute"), "page_views")
    # the log is read once; a row for each minute is little
    shared_dir(lines.sparkSession)
    counts = counts.checkpoint()
    days = counts.select(F.date_trunc("day", "minute").alias("day")).distinct()
    minutes = days.select(F.explode(F.sequence(
        F.col("day"), F.col("day") + F.expr("INTERVAL '23:59' HOUR TO MINUTE"), F.expr("INTERVAL '1' MINUTE"))).alias("minute"))
    views = minutes.join(counts, "minute", "left").fillna(0, ["page_views"]).withColumn("_hour", F.hour("minute"))
    usual = views.groupBy("_hour").agg(F.median("page_views").alias("usual_views"))
    apart = F.abs(F.col("page_views") - F.col("usual_views"))
    near = views.join(usual, "_hour")
    spread = near.groupBy("_hour").agg(F.greatest(F.median(apart), F.lit(1.0)).alias("spread"))
    return near.join(spread, "_hour").select("minute", "page_views", "usual_views", "spread",
                                             (apart > times * F.col("spread")).alias("unusual"))


def session_parts(lines: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """The part of each session that lies within one day: user_id, day, start, end, pages.  See ``session_pages``.

    Equal lines are of one user and day, so the views move once, dealt out by
    these, and are compared, cut and gathered where they are.
    """
    page = F.regexp_extract("http_request", r"^[^ ]* ([^ ?]*)", 1)
    views = (access_records(lines, strict=True, with_time=True)
             .select("line_id", "user_id", F.to_date("event_time").alias("day"), parse_iso_instant("timestamp").alias("at"),
                     F.nullif(page, F.lit("")).alias("page"), F.unhex(F.sha2("line", 256)).alias("text"))
             .repartition("user_id", "day"))
    copies = Window.partitionBy("user_id", "day", "at", "text").orderBy(F.col("line_id").asc_nulls_last())
    views = views.withColumn("copy", F.row_number().over(copies)).where("copy = 1").drop("copy", "text")
    in_day = Window.partitionBy("user_id", "day").orderBy("at", "line_id")
    pause = F.unix_seconds("at") - F.unix_seconds(F.lag("at").over(in_day))
    views = views.withColumn("new", F.when(pause >= gap_seconds, 1).otherwise(0)).withColumn("part", F.sum("new").over(in_day))
    repeats = [F.lag("page", i).over(in_day) == F.col("page") for i in range(1, 5)]
    same_part = F.lag("part", 4).over(in_day) == F.col("part")
    polled = F.coalesce(repeats[0] & repeats[1] & repeats[2] & repeats[3] & same_part, F.lit(False))
    told = F.when(F.col("page").isNotNull() & ~polled, F.struct("at", "line_id", "page"))
    return views.withColumn("told", told).groupBy("user_id", "day", "part").agg(
        F.date_trunc("second", F.min("at")).alias("start"), F.date_trunc("second", F.max("at")).alias("end"),
        F.transform(F.sort_array(F.collect_list("told")), lambda v: v["page"]).alias("pages")).drop("part")


def session_pages(lines: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """The pages of each session in the order viewed: user_id, session_start, pages.

    Sessions end after ``gap_seconds`` without a view.  Lines of equal text are
    one view.  A page is the second part of the request without its query; a view
    without one keeps the session going.  Views that repeat the page of the
    four before them are left out, as no path of up to four pages needs them, so
    a client that polls one page gives a short row.
    """
    shared_dir(lines.sparkSession)
    parts = session_parts(lines, gap_seconds).checkpoint()
    # a session that goes on past midnight has a part on each day
    parts = last_before(parts, ["user_id"], F.col("day"), ["start"], F.col("end"), "before")
    gap = F.unix_seconds("start") - F.unix_seconds("before")
    begins = F.when(F.col("before").isNull() | (gap >= gap_seconds), F.col("start"))
    parts = parts.withColumn("begins", begins).drop("end", "before").checkpoint()
    parts = last_before(parts, ["user_id"], F.col("day"), ["start"], F.col("begins"), "session_start", including=True)
    in_order = F.sort_array(F.collect_list(F.struct("start", "pages")))
    return parts.groupBy("user_id", "session_start").agg(F.flatten(F.transform(in_order, lambda part: part["pages"])).alias("pages"))


def frequent_page_paths(lines: DataFrame, share: float = 0.001, longest: int = 4) -> DataFrame:
    """Paths of two to ``longest`` pages that at least ``share`` of all sessions, and two, follow.

    Other pages may lie between those of a path.  Each session counts once for a path.
    """
    sessions = session_pages(lines).select(F.transform("pages", lambda p: F.array(p)).alias("sequence")).checkpoint()
    n = sessions.count()
    least = max(2, -(-n * round(share * 1_000_000) // 1_000_000))
    schema = "path string, pages int, sessions bigint, share double"
    if least > n:
        return lines.sparkSession.createDataFrame([], schema)
    # half a session below the least number, so that rounding cannot lose a path
    found = PrefixSpan(minSupport=(least - 0.5) / n, maxPatternLength=longest, sequenceCol="sequence").findFrequentSequentialPatterns(sessions)
    return found.where((F.size("sequence") > 1) & (F.col("freq") >= least)).select(
        F.array_join(F.flatten("sequence"), " ").alias("path"), F.size("sequence").alias("pages"),
        F.col("freq").alias("sessions"), (F.col("freq") / n).alias("share"))


def summarise_users(lines: DataFrame, table: str, location: str | None = None) -> None:
    """Append to ``table`` a sketch of the users seen on each day of ``lines``.

    A table that has earlier days, or other lines of the same days, needs only
    the new lines: sketches of one day are merged when read.
    """
    recs = access_records(lines, strict=True, with_time=True).where(F.col("user_id").isNotNull())
    sketches = recs.groupBy(F.to_date("event_time").alias("day")).agg(
        F.hll_sketch_agg("user_id", F.lit(_SKETCH_SIZE)).alias("users"))
    write_table(sketches, table, USERS_PER_DAY, "append", location)


def users_by_span(sketches: DataFrame) -> DataFrame:
    """Estimated distinct users from any first to any last day, from what ``summarise_users`` stored."""
    shared_dir(sketches.sparkSession)
    days = sketches.groupBy("day").agg(F.hll_union_agg("users").alias("users")).checkpoint()
    firsts = days.select(F.col("day").alias("first_day"))
    # the result has a row for each pair of days
    spans = firsts.join(days.withColumnRenamed("day", "last_day"), F.col("first_day") <= F.col("last_day"))
    so_far = Window.partitionBy("first_day").orderBy("last_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return spans.select("first_day", "last_day", F.hll_sketch_estimate(F.hll_union_agg("users").over(so_far)).alias("users"))


# --------------------------------------------------------------------------
# runs over a folder of Parquet tables


def traffic_anomalies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic_anomalies(read_table_file(spark, data_dir, "web_log_lines"))


def frequent_page_paths_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequent_page_paths(read_table_file(spark, data_dir, "web_log_lines"))


def unique_users_by_span_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out, tag = start(spark, "unique_users_by_span")
    table = f"rivulet_users_per_day_{tag}"
    summarise_users(read_table_file(spark, data_dir, "web_log_lines"), table, f"{out}/table")
    return users_by_span(spark.table(table))


# --------------------------------------------------------------------------
# DuckDB statements of what the jobs return, over a view ``web_log_lines``.

TRAFFIC_ANOMALIES_SQL = LOG_RECORDS_SQL + """
, minutes AS (
  SELECT day + to_minutes(m) AS minute
  FROM (SELECT DISTINCT date_trunc('day', minute) AS day FROM timed), range(1440) AS r(m)
), counted AS (
  SELECT minutes.minute, hour(minutes.minute) AS h, COUNT(timed.minute) AS page_views
  FROM minutes LEFT JOIN timed USING (minute) GROUP BY ALL
), usual AS (
  SELECT *, MEDIAN(page_views) OVER (PARTITION BY h) AS usual_views FROM counted
), spreads AS (
  SELECT *, GREATEST(MEDIAN(ABS(page_views - usual_views)) OVER (PARTITION BY h), 1) AS spread FROM usual
)
SELECT minute, page_views, usual_views, spread, ABS(page_views - usual_views) > 6 * spread AS unusual FROM spreads
"""

# The exact numbers that the estimates stand for.
USERS_BY_SPAN_SQL = LOG_RECORDS_SQL + """
, active AS (SELECT DISTINCT user_id, CAST(minute AS DATE) AS day FROM timed WHERE user_id IS NOT NULL),
days AS (SELECT DISTINCT day FROM active)
SELECT a.day AS first_day, b.day AS last_day, COUNT(DISTINCT user_id) AS users
FROM days a JOIN days b ON a.day <= b.day JOIN active ON active.day BETWEEN a.day AND b.day GROUP BY ALL
"""
