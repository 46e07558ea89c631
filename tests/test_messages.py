"""Message jobs against DuckDB statements of the same rules."""

import pytest
from pyspark.sql import functions as F

from rivulet.plans import messages
from tests.oracle import assert_same, rows_of

T = ["message_payloads"]

CASES = [
    (messages.message_flagging_batch_job, messages.FLAGGED_MESSAGES_SQL),
    (messages.message_flagging_custom_words_job, messages.FLAGGED_MESSAGES_CUSTOM_WORDS_SQL),
    (messages.flagged_per_minute_job, messages.FLAGGED_PER_MINUTE_SQL),
    (messages.flagged_per_user_job, messages.FLAGGED_PER_USER_SQL),
    (messages.keyword_message_counts_job, messages.KEYWORD_MESSAGE_COUNTS_SQL),
    (messages.message_publish_delay_job, messages.MESSAGE_PUBLISH_DELAY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql, T)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql, T)


def test_quarantine(spark, sf001):
    q = messages.message_quarantine_job(spark, sf001)
    assert_same(q, sf001, messages.MESSAGE_QUARANTINE_SQL, T, ["message_id", "publish_time", "payload"])
    assert q.where(F.col("error").isNull()).count() == 0


def test_top_flagged_users(spark, sf001):
    per_user = rows_of(messages.flagged_per_user_job(spark, sf001))
    flagged = sorted([(u, f) for u, _, f in per_user if f > 0], key=lambda r: -r[1])
    got = rows_of(messages.top_flagged_users_job(spark, sf001))
    assert len(got) == min(20, len(flagged))
    cutoff = flagged[len(got) - 1][1]
    assert all(f >= cutoff for _, f in got)
    assert {u for u, f in flagged if f > cutoff} <= {u for u, _ in got}
    assert set(got) <= set(flagged)


# Made-up messages for the test: an unpadded time, an impossible date, a
# malformed date, invalid UTF-8, truncated JSON, both id spellings, null text.
ODD_PAYLOADS = [
    (1, b'{"created_at": "5/Mar/2026:1:02:3", "tweet_id": "1", "text": "begun", "user": "a"}'),
    (2, b'{"created_at": "31/Feb/2026:01:02:03", "tweet_id": "2", "text": "gun", "user": "a"}'),
    (3, b'{"created_at": "05-Mar/2026:01:02:03", "tweet_id": "3", "text": "gun", "user": "a"}'),
    (4, b'\xff\xfe{"created_at"'),
    (5, b'{"created_at": "05/Mar/2026:01:02:03", "tweet_id": "5"'),
    (6, b'{"created_at": "05/Mar/2026:01:02:03", "tweep_id": "6", "text": "Gun drugstore", "user": " b"}'),
    (7, b'{"created_at": "05/Mar/2026:01:02:03", "tweet_id": "7", "text": null, "user": null}'),
    (8, b'{"created_at": "05/Mar/2026:01:02:03", "tweet_id": "8", "text": "ATTACK"}'),
]


def test_flagging_rules(spark):
    df = spark.createDataFrame(
        [(i, p) for i, p in ODD_PAYLOADS], "message_id bigint, payload binary"
    ).withColumn("publish_time", F.current_timestamp())
    parsed = messages.parse_messages(df)
    errors = {r.message_id: r._error for r in parsed.collect()}
    assert [i for i, e in sorted(errors.items()) if e is not None] == [2, 3, 4, 5]
    assert "UTF-8" in errors[4]
    out = {r.tweet_id: r for r in messages.flag(parsed).collect()}
    assert out["1"].flagged and str(out["1"].created_at) == "2026-03-05 01:02:03"
    assert out["6"].flagged and out["6"].user == " b"
    assert out["7"].flagged is False and out["7"].text is None
    assert out["8"].flagged is False


def test_keyword_counts_keep_zero_words(spark):
    df = spark.createDataFrame([(1, ODD_PAYLOADS[0][1])], "message_id bigint, payload binary")
    got = {r.keyword: r.messages for r in messages.keyword_message_counts(df, ["gun", "drug", "zzz"]).collect()}
    assert got == {"gun": 1, "drug": 0, "zzz": 0}
