"""JSON access-log jobs.

A log line is one JSON object with the keys ip, user_id, lat, lng,
timestamp, http_request, http_response, num_bytes and user_agent.  Two
readings are used:

* **lenient** (loading): any JSON object; absent keys are null, extra keys
  ignored; http_response and num_bytes must be null, an integer or a string
  holding one;
* **strict** (traffic statistics): additionally exactly the nine keys, and
  for time-based statistics a timestamp that reads as ISO-8601 with a zone.

Rejected lines are never silently dropped by the loading jobs: they go to a
quarantine folder with a reason.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions.time import parse_iso_instant, parse_iso_time, window_label
from rivulet.operators.aggregate import (
    approx_distinct,
    approx_quantiles,
    count_per_window,
    traffic_stats,
)
from rivulet.operators.filters import filter_below
from rivulet.operators.hooks import aggregate_with, expand_records, map_records
from rivulet.operators.ranking import rank_with_running_stats, top_k
from rivulet.operators.records import ERROR, accepted, keep_raw_for_rejects, parse_json, rejected
from rivulet.plans.common import lines_from_text, read_table_file, start
from rivulet.session import use_utc
from rivulet.schemas import (
    ACCESS_LOG,
    ACCESS_LOG_BY_DAY,
    ACCESS_LOG_KEYS,
    MINUTE_TRAFFIC,
    SMALL_RESPONSE_LOG,
    USER_TRAFFIC,
)
from rivulet.sinks.tables import LoadResult, fan_out, write_files, write_lines, write_table

RAW_COLUMNS = ["line_id", "file_name", "line"]
SMALL_RESPONSE_LIMIT = 120


# --------------------------------------------------------------------------
# parsing


def parse_logs(lines: DataFrame, strict: bool = False, with_time: bool = False, source: str = "line") -> DataFrame:
    """Typed log fields plus ``_error`` for every line.

    ``strict`` demands exactly the nine keys.  ``with_time`` adds
    ``event_time`` (UTC, whole seconds) and rejects lines whose timestamp
    does not read as ISO-8601 with a zone.
    """
    use_utc(lines.sparkSession)
    if not with_time:
        return parse_json(lines, ACCESS_LOG, source=source, exact_keys=strict, lenient=("lat", "lng"))
    return parse_json(
        lines, ACCESS_LOG, source=source, exact_keys=strict, lenient=("lat", "lng"),
        derived={"event_time": parse_iso_time("timestamp")},
        checks=[(F.col("event_time").isNull(), "timestamp is not ISO-8601")],
    )


def access_records(lines: DataFrame, strict: bool = False, with_time: bool = False) -> DataFrame:
    """Accepted log records only."""
    return accepted(parse_logs(lines, strict, with_time))


# --------------------------------------------------------------------------
# loading jobs


def load_logs(lines: DataFrame, table: str, location: str | None = None,
              quarantine: str | None = None) -> LoadResult:
    """Load log lines into the nine-column table, replacing its rows.

    Rejected lines go to ``quarantine`` (Parquet) with a reason.  The parse
    runs once; both writes read its staged result.
    """
    parsed = parse_logs(lines)
    cols = [c for c in RAW_COLUMNS if c in lines.columns]
    branches: list[Callable[[DataFrame], object]] = [
        lambda p: write_table(accepted(p), table, ACCESS_LOG, "truncate", location)
    ]
    if quarantine:
        branches.append(lambda p: write_files(rejected(p, cols), quarantine))
    return fan_out(keep_raw_for_rejects(parsed, ["line"]), branches)[0]


def load_log_files(spark: SparkSession, folder: str, table: str, quarantine: str,
                   location: str | None = None) -> DataFrame:
    """Load the text files below ``folder`` into ``table`` and reconcile them: per file, lines, loaded and rejected.

    Replaces the table's rows; rejected lines go to ``quarantine`` with file
    name and reason.  A file without any line gives no row.
    """
    lines = lines_from_text(spark, folder).drop("line_id")
    return fan_out(keep_raw_for_rejects(parse_logs(lines), ["line"]), [
        lambda p: write_table(accepted(p), table, ACCESS_LOG, "truncate", location),
        lambda p: write_files(rejected(p, ["file_name", "line"]), quarantine),
        lambda p: p.groupBy("file_name").agg(
            F.count(F.lit(1)).alias("lines"), F.count_if(F.col(ERROR).isNull()).alias("loaded"),
            F.count_if(F.col(ERROR).isNotNull()).alias("rejected")),
    ])[2]


def quarantine_logs(lines: DataFrame, path: str) -> int:
    """Write only the rejected side of the log load; returns rows written."""
    cols = [c for c in RAW_COLUMNS if c in lines.columns]
    return write_files(rejected(parse_logs(lines), cols), path)


def load_logs_by_day(lines: DataFrame, table: str, location: str | None = None,
                     quarantine: str | None = None) -> LoadResult:
    """Load log lines into a table partitioned by UTC event day.

    A rerun replaces exactly the days present in the input; other days keep
    their rows.  Lines whose timestamp does not read get a null day.
    """
    parsed = parse_logs(lines).withColumn("event_date", F.to_date(parse_iso_instant("timestamp")))
    cols = [c for c in RAW_COLUMNS if c in lines.columns]
    branches: list[Callable[[DataFrame], object]] = [
        lambda p: write_table(accepted(p), table, ACCESS_LOG_BY_DAY, "replace_days", location, ["event_date"])
    ]
    if quarantine:
        branches.append(lambda p: write_files(rejected(p, cols), quarantine))
    return fan_out(keep_raw_for_rejects(parsed, ["line"]), branches)[0]


def branch_logs(lines: DataFrame, archive: str, table: str, location: str | None = None,
                quarantine: str | None = None, limit: int = SMALL_RESPONSE_LIMIT) -> LoadResult:
    """Archive every raw line, then append small responses without user_agent.

    The archive is written first, straight from the input and before any
    parsing, so it holds every line (rejected and empty ones included) even
    if a later step fails.  The parse then runs once for the append and the
    quarantine.  Appending has no key: a rerun adds the same rows again.
    """
    cols = [c for c in RAW_COLUMNS if c in lines.columns]
    write_lines(lines, archive, "line")

    def append_small(p: DataFrame) -> LoadResult:
        small = filter_below(accepted(p), "num_bytes", limit).drop("user_agent")
        return write_table(small, table, SMALL_RESPONSE_LOG, "append", location)

    branches: list[Callable[[DataFrame], object]] = [append_small]
    if quarantine:
        branches.append(lambda p: write_files(rejected(p, cols), quarantine))
    return fan_out(keep_raw_for_rejects(parse_logs(lines), ["line"]), branches)[0]


# --------------------------------------------------------------------------
# traffic statistics


def user_traffic(lines: DataFrame) -> DataFrame:
    """Per user: page views and total, largest and smallest bytes (strict reading)."""
    return traffic_stats(access_records(lines, strict=True), ["user_id"])


def load_user_traffic(lines: DataFrame, table: str, location: str | None = None,
                      quarantine: str | None = None) -> LoadResult:
    """Replace ``table`` by the per-user traffic; rejected lines go to ``quarantine`` with a reason."""
    return _load_traffic(parse_logs(lines, strict=True), lines, ["user_id", "num_bytes"],
                         lambda recs: traffic_stats(recs, ["user_id"]), table, USER_TRAFFIC, location, quarantine)


def load_minute_traffic(lines: DataFrame, table: str, location: str | None = None, quarantine: str | None = None,
                        seconds: int = 60) -> LoadResult:
    """Replace ``table`` by the traffic per window; rejected lines, unreadable times included, go to ``quarantine``."""
    return _load_traffic(parse_logs(lines, strict=True, with_time=True), lines, ["event_time"],
                         lambda recs: _labelled_counts(recs, seconds), table, MINUTE_TRAFFIC, location, quarantine)


def _load_traffic(parsed: DataFrame, lines: DataFrame, fields: list[str], traffic: Callable[[DataFrame], DataFrame],
                  table: str, schema: T.StructType, location: str | None, quarantine: str | None) -> LoadResult:
    raw = [c for c in RAW_COLUMNS if c in lines.columns]
    branches: list[Callable[[DataFrame], object]] = [
        lambda p: write_table(traffic(accepted(p)), table, schema, "truncate", location)
    ]
    if quarantine:
        branches.append(lambda p: write_files(rejected(p, raw), quarantine))
    return fan_out(keep_raw_for_rejects(parsed.select(*raw, *fields, ERROR), raw), branches)[0]


def _labelled_counts(recs: DataFrame, seconds: int) -> DataFrame:
    counts = count_per_window(recs, "event_time", seconds)
    return counts.select("page_views", window_label(F.col("window.start")).alias("timestamp"))


def minute_traffic(lines: DataFrame, seconds: int = 60) -> DataFrame:
    """Page views per epoch-aligned window, labelled by the window's UTC start."""
    return _labelled_counts(access_records(lines, strict=True, with_time=True), seconds)


def small_response_user_traffic(lines: DataFrame, limit: int = SMALL_RESPONSE_LIMIT) -> DataFrame:
    """Per-user traffic over responses below ``limit`` bytes (lenient reading)."""
    return traffic_stats(filter_below(access_records(lines), "num_bytes", limit), ["user_id"])


def user_minute_traffic(lines: DataFrame, seconds: int = 60) -> DataFrame:
    recs = access_records(lines, strict=True, with_time=True)
    return (
        recs.groupBy("user_id", F.window("event_time", f"{seconds} seconds").start.alias("minute"))
        .agg(F.count(F.lit(1)).alias("page_views"), F.sum("num_bytes").alias("total_bytes"))
    )


def status_minute_traffic(lines: DataFrame, seconds: int = 60) -> DataFrame:
    recs = access_records(lines, strict=True, with_time=True)
    return (
        recs.groupBy("http_response", F.window("event_time", f"{seconds} seconds").start.alias("minute"))
        .agg(F.count(F.lit(1)).alias("page_views"))
    )


def user_daily_traffic(lines: DataFrame) -> DataFrame:
    recs = access_records(lines, strict=True, with_time=True).withColumn("day", F.to_date("event_time"))
    return traffic_stats(recs, ["user_id", "day"])


def hourly_error_share(lines: DataFrame) -> DataFrame:
    """Per UTC event hour: page views, those answered with a 5xx status, and their share."""
    recs = access_records(lines, strict=True, with_time=True)
    server_error = F.col("http_response").between(500, 599)
    agg = recs.groupBy(F.date_trunc("hour", "event_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("page_views"), F.count_if(server_error).alias("server_errors")
    )
    return agg.withColumn("error_share", F.col("server_errors") / F.col("page_views"))


def top_users_by_bytes(lines: DataFrame, k: int = 20) -> DataFrame:
    stats = traffic_stats(access_records(lines, strict=True), ["user_id"])
    return top_k(stats, "total_bytes", k).select("user_id", "page_views", "total_bytes")


def user_request_ranking(lines: DataFrame) -> DataFrame:
    """Each user's requests ranked by bytes, with running min, max and mean."""
    recs = access_records(lines).select("line_id", "user_id", "num_bytes")
    ranked = rank_with_running_stats(
        recs, ["user_id"], "num_bytes", rank="request_rank",
        min_of="num_bytes", max_of="num_bytes", avg_of="num_bytes",
        names=("min_bytes", "max_bytes", "avg_bytes"),
    )
    return ranked.select("line_id", "user_id", "num_bytes", "request_rank", "min_bytes", "max_bytes", "avg_bytes")


def user_sessions(lines: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Per user: sessions of page views, a new one after ``gap_seconds`` without a view.

    Views are joined into sessions within each day first and these across
    days after, so a user with a large share of all lines is spread over days
    and leaves only a few rows of each.
    """
    recs = access_records(lines, strict=True, with_time=True).withColumn("day", F.to_date("event_time"))
    seconds = recs.groupBy("user_id", "day", F.col("event_time").alias("start"), F.col("event_time").alias("end")).agg(
        F.count(F.lit(1)).alias("views"), F.sum("num_bytes").alias("bytes"))
    within_days = _join_close(seconds, ["user_id", "day"], gap_seconds)
    return _join_close(within_days, ["user_id"], gap_seconds).select(
        "user_id", F.col("start").alias("session_start"), F.col("end").alias("session_end"),
        (F.unix_seconds("end") - F.unix_seconds("start")).alias("duration_seconds"),
        F.col("views").alias("page_views"), F.col("bytes").alias("total_bytes"))


def _join_close(spans: DataFrame, keys: list[str], gap_seconds: int) -> DataFrame:
    """Join the spans (start, end, views, bytes) of each key that are less than ``gap_seconds`` apart."""
    in_order = Window.partitionBy(*keys).orderBy("start")
    pause = F.unix_seconds("start") - F.unix_seconds(F.lag("end").over(in_order))
    numbered = spans.withColumn("_new", F.when(pause >= gap_seconds, 1).otherwise(0)).withColumn(
        "_session", F.sum("_new").over(in_order))
    return numbered.groupBy(*keys, "_session").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("views").alias("views"),
        F.sum("bytes").alias("bytes")).drop("_session")


def user_retention(lines: DataFrame) -> DataFrame:
    """Of the users first seen on a day, how many view pages again on each later day, and their share.

    Lines shrink to one row per user and day before users are compared over days.
    """
    recs = access_records(lines, strict=True, with_time=True).where(F.col("user_id").isNotNull())
    active = recs.select("user_id", F.to_date("event_time").alias("day")).distinct()
    seen = active.withColumn("first_day", F.min("day").over(Window.partitionBy("user_id")))
    users = seen.groupBy("first_day", F.date_diff("day", "first_day").alias("days_after")).agg(
        F.count(F.lit(1)).alias("users"))
    newcomers = F.first("users").over(Window.partitionBy("first_day").orderBy("days_after"))
    return users.withColumn("share", F.col("users") / newcomers)


def minute_unique_users(lines: DataFrame, seconds: int = 60, rsd: float = 0.02) -> DataFrame:
    recs = access_records(lines, strict=True, with_time=True).withColumn(
        "minute", F.window("event_time", f"{seconds} seconds").start
    )
    return approx_distinct(recs, ["minute"], "user_id", "unique_users", rsd)


def user_bytes_quantiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    recs = access_records(lines, strict=True)
    return approx_quantiles(recs, ["user_id"], "num_bytes", {"median_bytes": 0.5, "p95_bytes": 0.95}, accuracy)


# --------------------------------------------------------------------------
# delivery quality


# Arrival file of a log line: logs/YYYY/MM/DD/<node>/access-HH.jsonl
ARRIVAL_FILE_PATTERN = r"logs/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+/access-([0-9]{2})[.]jsonl$"


def arrival_hour(file_name: str = "file_name"):
    """Start of the UTC hour a log file arrived in, from its name; null if the name does not say."""
    parts = [F.regexp_extract(F.col(file_name), ARRIVAL_FILE_PATTERN, i) for i in range(1, 5)]
    return F.when(
        F.col(file_name).rlike(ARRIVAL_FILE_PATTERN),
        F.try_to_timestamp(F.concat(parts[0], F.lit("-"), parts[1], F.lit("-"), parts[2], F.lit(" "), parts[3]),
                           F.lit("yyyy-MM-dd HH")),
    )


def arrival_lateness(lines: DataFrame) -> DataFrame:
    """Per arrival day: lines with an event time, those that arrived in a later
    hour than their event hour, and the largest such delay in minutes.

    The figures size a streaming watermark, which drops no line if it is as
    long as the largest delay: that to the end of the hour of arrival.
    """
    recs = access_records(lines).select("file_name", parse_iso_time("timestamp").alias("event_time"))
    recs = recs.where(F.col("event_time").isNotNull()).withColumn("_arrival", arrival_hour())
    late = F.col("event_time") < F.col("_arrival")
    # a line may have arrived as late as the end of its file's hour
    delay = (F.unix_seconds(F.col("_arrival")) + 3600 - F.unix_seconds(F.col("event_time"))) / 60.0
    return recs.groupBy(F.to_date("_arrival").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(late).alias("late_lines"),
        F.max(F.when(late, delay)).alias("max_late_minutes"),
    )


def duplicate_deliveries(lines: DataFrame) -> DataFrame:
    """Per arrival day: non-empty lines, and lines repeating the text of an
    earlier-delivered line (a redelivery under a new line_id).

    Counted with aggregates only: copies of one text are first combined per
    (text, day) on the map side, so a text delivered very many times is never
    gathered in one task.  Texts are compared by their SHA-256 digest, which
    shuffles 32 bytes per line instead of the whole text.
    """
    rows = lines.where(F.col("line") != "").select(
        F.sha2("line", 256).alias("text_key"), "line_id", F.to_date(arrival_hour()).alias("arrival_date")
    )
    per_day = rows.groupBy("text_key", "arrival_date").agg(
        F.count(F.lit(1)).alias("n"), F.min("line_id").alias("first_id")
    )
    first = F.min("first_id").over(Window.partitionBy("text_key"))
    per_day = per_day.withColumn("dups", F.col("n") - F.when(F.col("first_id") == first, 1).otherwise(0))
    return per_day.groupBy("arrival_date").agg(
        F.sum("n").alias("lines"), F.sum("dups").cast("bigint").alias("duplicate_lines")
    )


# --------------------------------------------------------------------------
# caller-supplied logic


def drop_agent_if_small(record: dict) -> dict | None:
    """Per-record function: the record without user_agent, or None for 120 bytes or more."""
    n = record.get("num_bytes")
    if n is None or n >= SMALL_RESPONSE_LIMIT:
        return None
    return {k: v for k, v in record.items() if k != "user_agent"}


def map_log_records(lines: DataFrame, fn: Callable[[dict], dict | None] = drop_agent_if_small) -> DataFrame:
    """Hand each accepted record to ``fn``; keep what it returns."""
    recs = access_records(lines).select(*ACCESS_LOG_KEYS)
    return map_records(recs, fn, SMALL_RESPONSE_LOG)


class MinuteLabel:
    """Generator: a window's count and the window -> (page_views, UTC label)."""

    def eval(self, count: int, window):
        from datetime import timezone

        start = window["start"]
        if start.tzinfo is None:
            start = start.astimezone(timezone.utc)
        yield count, start.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S")


def labelled_minute_traffic(lines: DataFrame, generator: type = MinuteLabel, seconds: int = 60) -> DataFrame:
    """Minute page views labelled by a caller's generator class."""
    counts = count_per_window(access_records(lines, strict=True, with_time=True), "event_time", seconds)
    return expand_records(counts, generator, "page_views bigint, timestamp string", ["page_views", "window"])


def total_or_null(values: pd.Series):
    """Summation that gives null over no values."""
    return int(values.sum()) if len(values) else None


def user_bytes_with(lines: DataFrame, fn: Callable = total_or_null, merge: Callable = total_or_null) -> DataFrame:
    """Per-user total bytes from a caller's function over the user's values, its partial results merged by ``merge``."""
    recs = access_records(lines, strict=True)
    return aggregate_with(recs, ["user_id"], "num_bytes", fn, merge, "total_bytes", "bigint")


# --------------------------------------------------------------------------
# runs over a folder of Parquet tables


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_file(spark, data_dir, "web_log_lines")


def log_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out, tag = start(spark, "log_load")
    res = load_logs(_lines(spark, data_dir), f"rivulet_access_log_{tag}", f"{out}/access_log", f"{out}/quarantine")
    return spark.table(res.table)


def log_load_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out, _ = start(spark, "log_quarantine")
    quarantine_logs(_lines(spark, data_dir), f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def log_load_by_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out, tag = start(spark, "log_load_by_day")
    res = load_logs_by_day(_lines(spark, data_dir), f"rivulet_access_log_by_day_{tag}", f"{out}/access_log",
                           f"{out}/quarantine")
    return spark.table(res.table)


def log_branch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out, tag = start(spark, "log_branch")
    res = branch_logs(_lines(spark, data_dir), f"{out}/archive", f"rivulet_small_responses_{tag}",
                      f"{out}/small_responses", f"{out}/quarantine")
    return spark.table(res.table)


def user_traffic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out, tag = start(spark, "user_traffic")
    res = load_user_traffic(_lines(spark, data_dir), f"rivulet_user_traffic_{tag}", f"{out}/user_traffic",
                            f"{out}/quarantine")
    return spark.table(res.table)


def minute_traffic_job(spark: SparkSession, data_dir: str, seconds: int = 60) -> DataFrame:
    out, tag = start(spark, "minute_traffic")
    res = load_minute_traffic(_lines(spark, data_dir), f"rivulet_minute_traffic_{tag}", f"{out}/minute_traffic",
                              f"{out}/quarantine", seconds)
    return spark.table(res.table)


def five_minute_traffic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return minute_traffic_job(spark, data_dir, seconds=300)


def small_response_user_traffic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return small_response_user_traffic(_lines(spark, data_dir))


def user_minute_traffic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_minute_traffic(_lines(spark, data_dir))


def status_minute_traffic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_minute_traffic(_lines(spark, data_dir))


def top_users_by_bytes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_users_by_bytes(_lines(spark, data_dir))


def user_daily_traffic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_daily_traffic(_lines(spark, data_dir))


def user_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_retention(_lines(spark, data_dir))


def user_request_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_request_ranking(_lines(spark, data_dir))


def user_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_sessions(_lines(spark, data_dir))


def minute_unique_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return minute_unique_users(_lines(spark, data_dir))


def user_bytes_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_bytes_quantiles(_lines(spark, data_dir))


def record_map_small_responses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return map_log_records(_lines(spark, data_dir))


def window_label_generator_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_minute_traffic(_lines(spark, data_dir))


def user_bytes_callable_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_bytes_with(_lines(spark, data_dir))


def hourly_error_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_error_share(_lines(spark, data_dir))


def log_arrival_lateness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrival_lateness(_lines(spark, data_dir))


def log_duplicate_deliveries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_deliveries(_lines(spark, data_dir))


# --------------------------------------------------------------------------
# DuckDB statements of what the jobs return, over a view ``web_log_lines``.
# They restate the reading rules independently of the Spark code and are
# used by the tests as an oracle.

# Every line with its fields as text, acceptance under the lenient and the
# strict reading, and its event time in epoch seconds.
LOG_RECORDS_SQL = r"""
WITH raw AS (
  SELECT line_id, file_name, line, (CASE WHEN json_valid(line) THEN line END)::JSON AS j
  FROM web_log_lines
), fields AS (
  SELECT line_id, file_name, line, j,
         COALESCE(json_type(j) = 'OBJECT', false) AS is_object,
         j->>'$.ip' AS ip, j->>'$.user_id' AS user_id,
         TRY_CAST(j->>'$.lat' AS DOUBLE) AS lat, TRY_CAST(j->>'$.lng' AS DOUBLE) AS lng,
         j->>'$.timestamp' AS "timestamp", j->>'$.http_request' AS http_request,
         j->>'$.http_response' AS response_text, j->>'$.num_bytes' AS bytes_text,
         j->>'$.user_agent' AS user_agent
  FROM raw
), typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(response_text, '[+-]?[0-9]+') THEN TRY_CAST(response_text AS BIGINT) END
           AS http_response,
         CASE WHEN regexp_full_match(bytes_text, '[+-]?[0-9]+') THEN TRY_CAST(bytes_text AS BIGINT) END
           AS num_bytes,
         CASE WHEN regexp_full_match("timestamp",
                '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})')
              THEN CAST(floor(epoch(TRY_CAST("timestamp" AS TIMESTAMPTZ))) AS BIGINT) END AS event_epoch
  FROM fields
), logs AS (
  SELECT *,
         is_object AND (response_text IS NULL OR http_response IS NOT NULL)
                   AND (bytes_text IS NULL OR num_bytes IS NOT NULL) AS accepted,
         COALESCE(list_sort(json_keys(j)) = ['http_request', 'http_response', 'ip', 'lat', 'lng', 'num_bytes',
                                             'timestamp', 'user_agent', 'user_id'], false) AS exact_keys
  FROM typed
), loaded AS (
  SELECT * FROM logs WHERE accepted
), strict AS (
  SELECT * FROM logs WHERE accepted AND exact_keys
), timed AS (
  SELECT *, make_timestamp(CAST(floor(event_epoch / 60) * 60 AS BIGINT) * 1000000) AS minute
  FROM strict WHERE event_epoch IS NOT NULL
)
"""

LOG_LOAD_SQL = LOG_RECORDS_SQL + """
SELECT ip, user_id, lat, lng, "timestamp", http_request, http_response, num_bytes, user_agent FROM loaded
"""

LOG_QUARANTINE_SQL = LOG_RECORDS_SQL + """
SELECT line_id, file_name, line FROM logs WHERE NOT accepted
"""

SMALL_RESPONSES_SQL = LOG_RECORDS_SQL + """
SELECT ip, user_id, lat, lng, "timestamp", http_request, http_response, num_bytes
FROM loaded WHERE num_bytes < 120
"""

LOG_BY_DAY_SQL = LOG_RECORDS_SQL + """
SELECT ip, user_id, lat, lng, "timestamp", http_request, http_response, num_bytes, user_agent,
       CAST(make_timestamp(event_epoch * 1000000) AS DATE) AS event_date
FROM loaded
"""

USER_TRAFFIC_SQL = LOG_RECORDS_SQL + """
SELECT user_id, COUNT(*) AS page_views, CAST(SUM(num_bytes) AS BIGINT) AS total_bytes,
       MAX(num_bytes) AS max_bytes, MIN(num_bytes) AS min_bytes
FROM strict GROUP BY user_id
"""

USER_TOTAL_BYTES_SQL = LOG_RECORDS_SQL + """
SELECT user_id, CAST(SUM(num_bytes) AS BIGINT) AS total_bytes FROM strict GROUP BY user_id
"""

SMALL_RESPONSE_USER_TRAFFIC_SQL = LOG_RECORDS_SQL + """
SELECT user_id, COUNT(*) AS page_views, CAST(SUM(num_bytes) AS BIGINT) AS total_bytes,
       MAX(num_bytes) AS max_bytes, MIN(num_bytes) AS min_bytes
FROM loaded WHERE num_bytes < 120 GROUP BY user_id
"""

MINUTE_TRAFFIC_SQL = LOG_RECORDS_SQL + """
SELECT COUNT(*) AS page_views, strftime(minute, '%Y-%m-%dT%H:%M:%S') AS "timestamp"
FROM timed GROUP BY minute
"""

FIVE_MINUTE_TRAFFIC_SQL = LOG_RECORDS_SQL + """
SELECT COUNT(*) AS page_views,
       strftime(make_timestamp(CAST(floor(event_epoch / 300) * 300 AS BIGINT) * 1000000),
                '%Y-%m-%dT%H:%M:%S') AS "timestamp"
FROM timed GROUP BY 2
"""

USER_MINUTE_TRAFFIC_SQL = LOG_RECORDS_SQL + """
SELECT user_id, minute, COUNT(*) AS page_views, CAST(SUM(num_bytes) AS BIGINT) AS total_bytes
FROM timed GROUP BY user_id, minute
"""

STATUS_MINUTE_TRAFFIC_SQL = LOG_RECORDS_SQL + """
SELECT http_response, minute, COUNT(*) AS page_views FROM timed GROUP BY http_response, minute
"""

USER_DAILY_TRAFFIC_SQL = LOG_RECORDS_SQL + """
SELECT user_id, CAST(minute AS DATE) AS day, COUNT(*) AS page_views, CAST(SUM(num_bytes) AS BIGINT) AS total_bytes,
       MAX(num_bytes) AS max_bytes, MIN(num_bytes) AS min_bytes
FROM timed GROUP BY user_id, CAST(minute AS DATE)
"""

# Rank positions among equal byte counts are free, so the statement fixes
# them by line_id; compare everything but the rank, and the rank by value.
USER_REQUEST_RANKING_SQL = LOG_RECORDS_SQL + """
SELECT line_id, user_id, num_bytes,
       CAST(ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY num_bytes DESC NULLS LAST, line_id) AS INTEGER)
         AS request_rank,
       MIN(num_bytes) OVER w AS min_bytes, MAX(num_bytes) OVER w AS max_bytes, AVG(num_bytes) OVER w AS avg_bytes
FROM loaded
WINDOW w AS (PARTITION BY user_id ORDER BY num_bytes DESC NULLS LAST
             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

# Per arrival day: lines with an event time, late lines and the largest delay.
ARRIVAL_LATENESS_SQL = LOG_RECORDS_SQL + r"""
, arrival_parts AS (
  SELECT event_epoch,
         regexp_extract(file_name, 'logs/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+/access-([0-9]{2})[.]jsonl$',
                        ['y', 'm', 'd', 'h']) AS a
  FROM loaded WHERE event_epoch IS NOT NULL
), arrivals AS (
  SELECT event_epoch,
         CASE WHEN a.y <> '' THEN epoch(make_timestamp(a.y::BIGINT, a.m::BIGINT, a.d::BIGINT, a.h::BIGINT, 0, 0))
         END AS arrival_epoch
  FROM arrival_parts
)
SELECT CAST(make_timestamp(CAST(arrival_epoch AS BIGINT) * 1000000) AS DATE) AS arrival_date,
       COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE event_epoch < arrival_epoch) AS late_lines,
       MAX((arrival_epoch + 3600 - event_epoch) / 60.0) FILTER (WHERE event_epoch < arrival_epoch) AS max_late_minutes
FROM arrivals GROUP BY 1
"""

# Per arrival day: non-empty lines and redeliveries of an earlier line's text.
DUPLICATE_DELIVERIES_SQL = r"""
WITH rows AS (
  SELECT line, line_id,
         CAST(strptime(regexp_extract(file_name, 'logs/([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]+/access-[0-9]{2}[.]jsonl$', 1),
                       '%Y/%m/%d') AS DATE) AS arrival_date
  FROM web_log_lines WHERE line <> ''
), firsts AS (
  SELECT line, MIN(line_id) AS first_id FROM rows GROUP BY line
)
SELECT r.arrival_date, COUNT(*) AS lines, COUNT(*) FILTER (WHERE r.line_id <> f.first_id) AS duplicate_lines
FROM rows r JOIN firsts f USING (line) GROUP BY r.arrival_date
"""

# Per UTC event hour: page views, 5xx answers and their share.
HOURLY_ERROR_SHARE_SQL = LOG_RECORDS_SQL + """
SELECT date_trunc('hour', minute) AS hour, COUNT(*) AS page_views,
       COUNT(*) FILTER (WHERE http_response BETWEEN 500 AND 599) AS server_errors,
       COUNT(*) FILTER (WHERE http_response BETWEEN 500 AND 599) / COUNT(*) AS error_share
FROM timed GROUP BY 1
"""

# Per first day and days since: users active then, and their share of the day's new users.
USER_RETENTION_SQL = LOG_RECORDS_SQL + """
, active AS (
  SELECT DISTINCT user_id, CAST(minute AS DATE) AS day FROM timed WHERE user_id IS NOT NULL
), firsts AS (
  SELECT user_id, MIN(day) AS first_day FROM active GROUP BY user_id
), newcomers AS (
  SELECT first_day, COUNT(*) AS n FROM firsts GROUP BY first_day
)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_after, COUNT(*) AS users, COUNT(*) / ANY_VALUE(n) AS share
FROM active JOIN firsts USING (user_id) JOIN newcomers USING (first_day) GROUP BY 1, 2
"""

# Per log file: its lines, those that load and those that do not.
LOG_FILE_COUNTS_SQL = LOG_RECORDS_SQL + """
, good AS (SELECT file_name, COUNT(*) AS loaded FROM loaded GROUP BY file_name)
SELECT file_name, COUNT(*) AS lines, COALESCE(ANY_VALUE(loaded), 0) AS loaded,
       COUNT(*) - COALESCE(ANY_VALUE(loaded), 0) AS rejected
FROM web_log_lines LEFT JOIN good USING (file_name) GROUP BY file_name
"""
