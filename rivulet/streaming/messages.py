"""Streaming message jobs: flag and append, drop redeliveries, per-minute counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rivulet.functions.text import DEFAULT_WORDS
from rivulet.plans.common import start
from rivulet.plans.messages import RAW_COLUMNS, flag, parse_messages
from rivulet.operators.records import accepted, rejected
from rivulet.schemas import FLAGGED_MESSAGE, struct
from rivulet.sources.readers import read_messages
from rivulet.streaming.common import (
    MERGE_AFTER,
    BatchTable,
    added_counts_stream,
    append_files,
    append_stream,
    current_result_stream,
    run_batches,
    run_to_end,
)

PAYLOADS = struct(("message_id", T.LongType()), ("publish_time", T.TimestampType()), ("payload", T.BinaryType()))
DEDUP_MESSAGE = struct(("message_id", T.LongType()), *[(f.name, f.dataType) for f in FLAGGED_MESSAGE.fields])
FLAGGED_PER_MINUTE = struct(("minute", T.TimestampType()), ("messages", T.LongType()),
                            ("flagged_messages", T.LongType()))

WORDS_PER_DAY = struct(("day", T.DateType()), ("word", T.StringType()), ("messages", T.LongType()))
# The words of each day whose messages rose most over the calendar day before.
TRENDING_WORDS = """
WITH daily AS (
  SELECT day, word, sum(messages) AS messages FROM {table} GROUP BY day, word
), changes AS (
  SELECT day, word, messages, messages - IF(lag(day) OVER days = date_sub(day, 1), lag(messages) OVER days, 0) AS rise
  FROM daily WINDOW days AS (PARTITION BY word ORDER BY day)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY rise DESC) AS trend_rank FROM changes
)
SELECT day, trend_rank, word, messages, rise FROM ranked WHERE trend_rank <= {top}
"""


def flag_message_stream(payloads: DataFrame, table: str, location: str | None, checkpoint: str,
                        quarantine: str | None = None, words: Sequence[str] = DEFAULT_WORDS,
                        available_now: bool = True) -> list[StreamingQuery]:
    """Decode, parse, flag and append every accepted message; quarantine the rest."""
    parsed = parse_messages(payloads)
    queries = [append_stream(flag(parsed, words), table, FLAGGED_MESSAGE, f"{checkpoint}/table", location,
                             available_now=available_now)]
    if quarantine:
        raw = [c for c in RAW_COLUMNS if c in payloads.columns]
        queries.append(append_files(rejected(parsed, raw), quarantine, f"{checkpoint}/quarantine", available_now))
    return queries


def flag_message_once_stream(payloads: DataFrame, view: str, location: str, checkpoint: str,
                             words: Sequence[str] = DEFAULT_WORDS, available_now: bool = True) -> StreamingQuery:
    """As ``flag_message_stream``, with each message_id appended once however often and late it is redelivered.

    Redeliveries repeat the publish time, so a micro-batch is compared only
    with stored messages of the same span of publish times; these are found
    by the statistics of the stored files.
    """
    msgs = flag(parse_messages(payloads), words, keep=["message_id", "publish_time"])
    columns = ", ".join(f"`{c}`" for c in DEDUP_MESSAGE.fieldNames())
    schema = struct(*[(f.name, f.dataType) for f in DEDUP_MESSAGE.fields], ("publish_time", T.TimestampType()))
    batches = BatchTable(payloads.sparkSession, view, schema, location, f"SELECT {columns} FROM {{table}}")

    def append_new(batch: DataFrame, batch_id: int) -> None:
        span = batch.agg(F.min("publish_time").alias("low"), F.max("publish_time").alias("high")).first()
        stored = batch.sparkSession.table(batches.table).where(
            (F.col("batch_id") != batch_id) & F.col("publish_time").between(F.lit(span.low), F.lit(span.high)))
        new = batch.dropDuplicates(["message_id"]).join(stored.select("message_id"), "message_id", "left_anti")
        batches.write(new, batch_id)

    return run_batches(msgs, "append", checkpoint, append_new, available_now)


def flagged_per_minute_stream(payloads: DataFrame, table: str, location: str, checkpoint: str,
                              words: Sequence[str] = DEFAULT_WORDS, available_now: bool = True) -> StreamingQuery:
    """Keep per-minute message and flagged counts current; late messages count."""
    msgs = flag(parse_messages(payloads), words)
    agg = msgs.groupBy(F.window("created_at", "60 seconds").alias("w")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if("flagged").alias("flagged_messages")
    )
    out = agg.select(F.col("w.start").alias("minute"), "messages", "flagged_messages")
    return current_result_stream(out, ["minute"], table, FLAGGED_PER_MINUTE, checkpoint, location, available_now)


def trending_words_stream(payloads: DataFrame, view: str, location: str, checkpoint: str, top: int = 20,
                          available_now: bool = True, merge_after: int = MERGE_AFTER) -> StreamingQuery:
    """Keep current, for each day, the ``top`` words whose use rose most over the day before.

    Words are the lower-cased parts of a text between Unicode white space.  A
    message counts once for each of its words, on the day it was created,
    however often it is delivered and however late.
    """
    once = accepted(parse_messages(payloads)).select(
        "message_id", F.to_date("created_at").alias("day"), "text").dropDuplicates(["message_id"])

    def count(messages: DataFrame) -> DataFrame:
        words = F.array_distinct(F.split(F.lower("text"), r"\p{IsWhite_Space}+"))
        return (messages.select("day", F.explode(words).alias("word")).where("word <> ''")
                .groupBy("day", "word").agg(F.count(F.lit(1)).alias("messages")))

    return added_counts_stream(once, count, view, WORDS_PER_DAY, checkpoint, location,
                               TRENDING_WORDS.replace("{top}", str(int(top))), available_now, merge_after)


# --------------------------------------------------------------------------
# runs over a folder of Parquet tables


def _source(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_messages(spark, "parquet", PAYLOADS, path=f"{data_dir.rstrip('/')}/message_payloads*.parquet")


def message_flagging_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out, tag = start(spark, "message_flagging")
    table = f"rivulet_flagged_messages_{tag}"
    run_to_end(*flag_message_stream(_source(spark, data_dir), table, f"{out}/table", f"{out}/checkpoint",
                                    f"{out}/quarantine"))
    return spark.table(table)


def message_flagging_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out, tag = start(spark, "message_flagging_dedup")
    table = f"rivulet_flagged_messages_dedup_{tag}"
    run_to_end(flag_message_once_stream(_source(spark, data_dir), table, f"{out}/table", f"{out}/checkpoint"))
    return spark.table(table)


def flagged_per_minute_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out, tag = start(spark, "flagged_per_minute_stream")
    table = f"rivulet_flagged_per_minute_{tag}"
    run_to_end(flagged_per_minute_stream(_source(spark, data_dir), table, f"{out}/table", f"{out}/checkpoint"))
    return spark.table(table)


def trending_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out, tag = start(spark, "trending_words")
    view = f"rivulet_trending_words_{tag}"
    run_to_end(trending_words_stream(_source(spark, data_dir), view, f"{out}/table", f"{out}/checkpoint"))
    return spark.table(view)
