"""Streaming access-log jobs: ingest, per-minute and per-user traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.functions.time import window_label
from rivulet.operators.aggregate import traffic_stats
from rivulet.operators.records import accepted, rejected
from rivulet.plans.common import start
from rivulet.plans.logs import RAW_COLUMNS, access_records, parse_logs
from rivulet.schemas import ACCESS_LOG, MINUTE_TRAFFIC, USER_TRAFFIC, struct
from rivulet.streaming.common import (
    MERGE_AFTER,
    append_files,
    append_stream,
    current_result_stream,
    run_to_end,
    stream_table_files,
)
from pyspark.sql import types as T

LINES = struct(("line_id", T.LongType()), ("file_name", T.StringType()), ("line", T.StringType()))


def ingest_logs(lines: DataFrame, table: str, location: str, checkpoint: str, quarantine: str | None = None,
                available_now: bool = True) -> list[StreamingQuery]:
    """Append accepted log records to the table as files arrive; quarantine the rest."""
    parsed = parse_logs(lines)
    queries = [append_stream(accepted(parsed), table, ACCESS_LOG, f"{checkpoint}/table", location,
                             available_now=available_now)]
    if quarantine:
        cols = [c for c in RAW_COLUMNS if c in lines.columns]
        queries.append(append_files(rejected(parsed, cols), quarantine, f"{checkpoint}/quarantine", available_now))
    return queries


def minute_traffic_stream(lines: DataFrame, table: str, location: str, checkpoint: str, seconds: int = 60,
                          available_now: bool = True) -> StreamingQuery:
    """Keep the minute table current; late lines still count."""
    recs = access_records(lines, strict=True, with_time=True)
    agg = recs.groupBy(F.window("event_time", f"{seconds} seconds").alias("window")).agg(
        F.count(F.lit(1)).alias("page_views")
    )
    out = agg.select("page_views", window_label(F.col("window.start")).alias("timestamp"))
    return current_result_stream(out, ["timestamp"], table, MINUTE_TRAFFIC, checkpoint, location, available_now)


def user_traffic_stream(lines: DataFrame, table: str, location: str, checkpoint: str,
                        available_now: bool = True, merge_after: int = MERGE_AFTER) -> StreamingQuery:
    """Keep the per-user table current."""
    agg = traffic_stats(access_records(lines, strict=True), ["user_id"])
    return current_result_stream(agg, ["user_id"], table, USER_TRAFFIC, checkpoint, location, available_now, merge_after)


# --------------------------------------------------------------------------
# runs over a folder of Parquet tables


def log_ingest_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out, tag = start(spark, "log_ingest_stream")
    src = stream_table_files(spark, data_dir, "web_log_lines", LINES)
    table = f"rivulet_access_log_stream_{tag}"
    run_to_end(*ingest_logs(src, table, f"{out}/table", f"{out}/checkpoint", f"{out}/quarantine"))
    return spark.table(table)


def minute_traffic_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out, tag = start(spark, "minute_traffic_stream")
    src = stream_table_files(spark, data_dir, "web_log_lines", LINES)
    table = f"rivulet_minute_traffic_stream_{tag}"
    run_to_end(minute_traffic_stream(src, table, f"{out}/table", f"{out}/checkpoint"))
    return spark.table(table)


def user_traffic_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out, tag = start(spark, "user_traffic_stream")
    src = stream_table_files(spark, data_dir, "web_log_lines", LINES)
    table = f"rivulet_user_traffic_stream_{tag}"
    run_to_end(user_traffic_stream(src, table, f"{out}/table", f"{out}/checkpoint"))
    return spark.table(table)
