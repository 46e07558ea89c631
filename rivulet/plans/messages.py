"""Broker message jobs.

A message payload is UTF-8 JSON ``{"created_at", "tweet_id", "text",
"user"}`` where created_at is a wall time such as ``05/Mar/2026:01:02:03``
(fields padded or not) read as UTC.  Some producers spell the id key
``tweep_id``; either spelling fills ``tweet_id``.  A message is rejected
when its bytes are not UTF-8, it is not one JSON object, or created_at is
absent or not a real calendar time.  Flagging marks texts that contain a
watched word as a case-sensitive substring and never drops a message.

The transform is shared by the batch jobs here and the streaming jobs in
``rivulet.streaming.messages``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import DEFAULT_WORDS, contains_any, decode_text, utf8_error
from rivulet.functions.time import parse_log_time
from rivulet.operators.ranking import top_k
from rivulet.operators.records import ERROR, accepted, parse_json, rejected
from rivulet.plans.common import read_table_file, start
from rivulet.session import use_utc
from rivulet.schemas import MESSAGE
from rivulet.sinks.tables import write_files

RAW_COLUMNS = ["message_id", "publish_time", "payload"]
FLAGGED_COLUMNS = ["created_at", "tweet_id", "text", "user", "flagged"]


def parse_messages(payloads: DataFrame, source: str = "payload") -> DataFrame:
    """Decoded, parsed message fields plus ``_error`` for every payload.

    ``created_at`` becomes a UTC timestamp and ``tweet_id`` takes
    ``tweep_id`` when absent.
    """
    use_utc(payloads.sparkSession)
    decoded = payloads.withColumn("_text", decode_text(source))
    parsed = parse_json(
        decoded, MESSAGE, source="_text",
        derived={"_created": parse_log_time("created_at")},
        checks=[
            (F.col("created_at").isNull(), "created_at is absent"),
            (F.col("_created").isNull(), "created_at is not d/MMM/yyyy:H:m:s"),
        ],
    )
    return parsed.select(
        *payloads.columns,
        F.col("_created").alias("created_at"),
        F.coalesce("tweet_id", "tweep_id").alias("tweet_id"),
        "text",
        "user",
        F.when(utf8_error(source), F.lit("payload is not valid UTF-8")).otherwise(F.col(ERROR)).alias(ERROR),
    )


def flag(parsed: DataFrame, words: Sequence[str] = DEFAULT_WORDS, keep: Sequence[str] = ()) -> DataFrame:
    """Accepted messages with ``flagged`` set; every accepted message is kept."""
    return accepted(parsed).select(
        *keep, "created_at", "tweet_id", "text", "user", contains_any("text", words).alias("flagged")
    )


def flag_messages(payloads: DataFrame, words: Sequence[str] = DEFAULT_WORDS) -> DataFrame:
    """The message-flagging transform (batch or stream)."""
    return flag(parse_messages(payloads), words)


def message_rejects(payloads: DataFrame) -> DataFrame:
    return rejected(parse_messages(payloads), RAW_COLUMNS)


def flagged_per_minute(payloads: DataFrame, words: Sequence[str] = DEFAULT_WORDS) -> DataFrame:
    msgs = flag_messages(payloads, words)
    return msgs.groupBy(F.window("created_at", "60 seconds").start.alias("minute")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if("flagged").alias("flagged_messages")
    )


def flagged_per_user(payloads: DataFrame, words: Sequence[str] = DEFAULT_WORDS) -> DataFrame:
    msgs = flag_messages(payloads, words)
    return msgs.groupBy("user").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if("flagged").alias("flagged_messages")
    )


def top_flagged_users(payloads: DataFrame, k: int = 20, words: Sequence[str] = DEFAULT_WORDS) -> DataFrame:
    msgs = flag_messages(payloads, words).where("flagged")
    counts = msgs.groupBy("user").agg(F.count(F.lit(1)).alias("flagged_messages"))
    return top_k(counts, "flagged_messages", k)


def keyword_message_counts(payloads: DataFrame, words: Sequence[str] = DEFAULT_WORDS) -> DataFrame:
    """Messages containing each watched word; one row per word, zeros included.

    One global aggregation pass computes every word's count; the single
    result row is then unfolded into one row per word.
    """
    words = list(words)
    msgs = accepted(parse_messages(payloads))
    totals = msgs.agg(*[F.count_if(contains_any("text", [w])).alias(f"_w{i}") for i, w in enumerate(words)])
    pairs = F.array(*[F.struct(F.lit(w).alias("keyword"), F.col(f"_w{i}").alias("messages"))
                      for i, w in enumerate(words)])
    return totals.select(F.inline(pairs))


def publish_delays(payloads: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per creation hour: messages, those published more than
    ``late_after_seconds`` after they were created, and the largest delay in
    minutes -- what a streaming watermark on creation time must allow for.
    """
    msgs = accepted(parse_messages(payloads))
    delay = F.unix_micros("publish_time") - F.unix_micros("created_at")
    return msgs.groupBy(F.date_trunc("hour", "created_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(delay > F.lit(late_after_seconds * 1_000_000)).alias("late_messages"),
        (F.max(delay) / 60e6).alias("max_delay_minutes"),
    )


# --------------------------------------------------------------------------
# runs over a folder of Parquet tables


def _payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_file(spark, data_dir, "message_payloads")


def message_flagging_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return flag_messages(_payloads(spark, data_dir))


def message_flagging_custom_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return flag_messages(_payloads(spark, data_dir), ["ka", "ZEN", "é"])


def message_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out, _ = start(spark, "message_quarantine")
    write_files(message_rejects(_payloads(spark, data_dir)), f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def flagged_per_minute_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return flagged_per_minute(_payloads(spark, data_dir))


def flagged_per_user_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return flagged_per_user(_payloads(spark, data_dir))


def top_flagged_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_flagged_users(_payloads(spark, data_dir))


def keyword_message_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyword_message_counts(_payloads(spark, data_dir))


def message_publish_delay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_delays(_payloads(spark, data_dir))


# --------------------------------------------------------------------------
# DuckDB statements of what the jobs return, over a view ``message_payloads``.

# Every payload with its decoded fields, created_at as a UTC timestamp, and
# whether it is accepted.
MESSAGE_RECORDS_SQL = r"""
WITH decoded AS (
  SELECT message_id, publish_time, payload, TRY(decode(payload)) AS body FROM message_payloads
), parsed AS (
  SELECT *, (CASE WHEN json_valid(body) THEN body END)::JSON AS j FROM decoded
), fields AS (
  SELECT message_id, publish_time, payload,
         COALESCE(json_type(j) = 'OBJECT', false) AS is_object,
         j->>'$.created_at' AS created_text,
         COALESCE(j->>'$.tweet_id', j->>'$.tweep_id') AS tweet_id,
         j->>'$.text' AS "text", j->>'$.user' AS "user"
  FROM parsed
), messages AS (
  SELECT *,
         CASE WHEN regexp_full_match(created_text, '[0-9]{1,2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
              THEN try_strptime(created_text, '%d/%b/%Y:%H:%M:%S') END AS created_at
  FROM fields
), accepted AS (
  SELECT *,
         COALESCE(contains("text", 'attack') OR contains("text", 'drug') OR contains("text", 'gun'), false)
           AS flagged
  FROM messages WHERE is_object AND created_at IS NOT NULL
)
"""

FLAGGED_MESSAGES_SQL = MESSAGE_RECORDS_SQL + """
SELECT created_at, tweet_id, "text", "user", flagged FROM accepted
"""

FLAGGED_MESSAGES_CUSTOM_WORDS_SQL = MESSAGE_RECORDS_SQL + """
SELECT created_at, tweet_id, "text", "user",
       COALESCE(contains("text", 'ka') OR contains("text", 'ZEN') OR contains("text", 'é'), false) AS flagged
FROM accepted
"""

FLAGGED_MESSAGES_DEDUP_SQL = MESSAGE_RECORDS_SQL + """
SELECT DISTINCT message_id, created_at, tweet_id, "text", "user", flagged FROM accepted
"""

MESSAGE_QUARANTINE_SQL = MESSAGE_RECORDS_SQL + """
SELECT message_id, publish_time, payload FROM messages WHERE NOT (is_object AND created_at IS NOT NULL)
"""

FLAGGED_PER_MINUTE_SQL = MESSAGE_RECORDS_SQL + """
SELECT date_trunc('minute', created_at) AS minute, COUNT(*) AS messages,
       COUNT(*) FILTER (WHERE flagged) AS flagged_messages
FROM accepted GROUP BY 1
"""

FLAGGED_PER_USER_SQL = MESSAGE_RECORDS_SQL + """
SELECT "user", COUNT(*) AS messages, COUNT(*) FILTER (WHERE flagged) AS flagged_messages
FROM accepted GROUP BY "user"
"""

KEYWORD_MESSAGE_COUNTS_SQL = MESSAGE_RECORDS_SQL + """
SELECT w.keyword, COUNT(a."text") FILTER (WHERE contains(a."text", w.keyword)) AS messages
FROM (VALUES ('attack'), ('drug'), ('gun')) w(keyword) CROSS JOIN accepted a
GROUP BY w.keyword
"""

MESSAGE_PUBLISH_DELAY_SQL = MESSAGE_RECORDS_SQL + """
, delays AS (
  SELECT date_trunc('hour', created_at) AS hour,
         epoch_us(publish_time) - epoch_us(created_at) AS delay_us
  FROM accepted
)
SELECT hour, COUNT(*) AS messages, COUNT(*) FILTER (WHERE delay_us > 3600000000) AS late_messages,
       MAX(delay_us) / 60e6 AS max_delay_minutes
FROM delays GROUP BY hour
"""
