"""Streaming jobs: equal to their batch forms, and restartable from the
checkpoint without loss or repeats."""

import collections
import datetime as dt
import os
import re

import pyarrow.parquet as pq

from rivulet.plans import logs, messages, rides
from rivulet.plans.common import lines_from_text
from rivulet.sources.readers import read_messages
from rivulet.streaming import logs as slogs
from rivulet.streaming import messages as smsg
from rivulet.streaming import rides as srides
from rivulet.streaming.common import run_to_end
from tests.oracle import rows_of

LINES_SCHEMA = "line_id bigint, file_name string, line string"


def _split_table(src: str, folder, parts: int):
    """Write a table's rows, in order, as ``parts`` files landing one by one."""
    table = pq.read_table(src)
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    return [(folder / f"part-{i:03d}.parquet", table.slice(bounds[i], bounds[i + 1] - bounds[i]))
            for i in range(parts)]


def test_log_ingest_restart_equals_batch(spark, sf001, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    pieces = _split_table(f"{sf001}/web_log_lines.parquet", landing, 4)
    out = tmp_path / "out"
    table = "test_log_stream"
    for i in (2, 4):  # two runs: files 0-1, stop, then files 2-3
        for path, piece in pieces[:i]:
            if not path.exists():
                pq.write_table(piece, path)
        src = spark.readStream.schema(LINES_SCHEMA).option("maxFilesPerTrigger", "1").parquet(str(landing))
        run_to_end(*slogs.ingest_logs(src, table, str(out / "table"), str(out / "ck"), str(out / "q")))
    batch = logs.access_records(spark.read.parquet(f"{sf001}/web_log_lines.parquet")).select(*spark.table(table).columns)
    assert rows_of(spark.table(table)) == rows_of(batch)
    # a third run with no new files adds nothing
    src = spark.readStream.schema(LINES_SCHEMA).parquet(str(landing))
    run_to_end(*slogs.ingest_logs(src, table, str(out / "table"), str(out / "ck"), str(out / "q")))
    assert spark.table(table).count() == batch.count()
    q = spark.read.parquet(str(out / "q"))
    assert q.count() + batch.count() == spark.read.parquet(f"{sf001}/web_log_lines.parquet").count()


def test_minute_and_user_traffic_streams(spark, sf001, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    pieces = _split_table(f"{sf001}/web_log_lines.parquet", landing, 3)
    for i in (1, 3):
        for path, piece in pieces[:i]:
            if not path.exists():
                pq.write_table(piece, path)
        src = spark.readStream.schema(LINES_SCHEMA).parquet(str(landing))
        run_to_end(slogs.minute_traffic_stream(src, "test_minute_stream", str(tmp_path / "m"), str(tmp_path / "mck")))
        src = spark.readStream.schema(LINES_SCHEMA).parquet(str(landing))
        run_to_end(slogs.user_traffic_stream(src, "test_user_stream", str(tmp_path / "u"), str(tmp_path / "uck")))
    lines = spark.read.parquet(f"{sf001}/web_log_lines.parquet")
    assert rows_of(spark.table("test_minute_stream")) == rows_of(logs.minute_traffic(lines))
    assert rows_of(spark.table("test_user_stream")) == rows_of(logs.user_traffic(lines))


def test_message_restart_and_dedup(spark, sf001, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    pieces = _split_table(f"{sf001}/message_payloads.parquet", landing, 2)
    for i in (1, 2):
        path, piece = pieces[i - 1]
        pq.write_table(piece, path)
        src = spark.readStream.schema(smsg.PAYLOADS).parquet(str(landing))
        run_to_end(*smsg.flag_message_stream(src, "test_msg_stream", str(tmp_path / "t"), str(tmp_path / "ck"),
                                             str(tmp_path / "q")))
        src = spark.readStream.schema(smsg.PAYLOADS).parquet(str(landing))
        run_to_end(smsg.flag_message_once_stream(src, "test_msg_dedup", str(tmp_path / "d"), str(tmp_path / "dck")))
        src = spark.readStream.schema(smsg.PAYLOADS).parquet(str(landing))
        run_to_end(smsg.flagged_per_minute_stream(src, "test_msg_minute", str(tmp_path / "m"), str(tmp_path / "mck")))
    payloads = spark.read.parquet(f"{sf001}/message_payloads.parquet")
    batch = messages.flag_messages(payloads)
    assert rows_of(spark.table("test_msg_stream")) == rows_of(batch)
    dedup = spark.table("test_msg_dedup")
    assert dedup.count() == dedup.select("message_id").distinct().count()
    accepted_ids = messages.flag(messages.parse_messages(payloads), keep=["message_id"]).select("message_id").distinct()
    assert dedup.count() == accepted_ids.count()
    assert rows_of(spark.table("test_msg_minute")) == rows_of(messages.flagged_per_minute(payloads))


def test_ride_streams(spark, sf001, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    pieces = _split_table(f"{sf001}/ride_point_lines.parquet", landing, 2)
    for i in (1, 2):
        path, piece = pieces[i - 1]
        pq.write_table(piece, path)
        src = spark.readStream.schema(LINES_SCHEMA).parquet(str(landing))
        run_to_end(*srides.ingest_ride_stream(src, "test_ride_stream", str(tmp_path / "t"), str(tmp_path / "ck")))
        src = spark.readStream.schema(LINES_SCHEMA).parquet(str(landing))
        run_to_end(srides.status_per_minute_stream(src, "test_ride_minute", str(tmp_path / "m"), str(tmp_path / "mck")))
    lines = spark.read.parquet(f"{sf001}/ride_point_lines.parquet")
    table = spark.table("test_ride_stream")
    assert rows_of(table) == rows_of(rides.ride_points(lines).select(*table.columns))
    assert rows_of(spark.table("test_ride_minute")) == rows_of(rides.ride_status_per_minute(lines))


def test_read_messages_from_a_landing_folder(spark, sf001, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    pq.write_table(pq.read_table(f"{sf001}/message_payloads.parquet"), landing / "part-000.parquet")
    src = read_messages(spark, "parquet", smsg.PAYLOADS, path=str(landing))
    run_to_end(*smsg.flag_message_stream(src, "test_msg_landing", str(tmp_path / "t"), str(tmp_path / "ck")))
    payloads = spark.read.parquet(f"{sf001}/message_payloads.parquet")
    assert rows_of(spark.table("test_msg_landing")) == rows_of(messages.flag_messages(payloads))


def test_every_message_once_whatever_the_order(spark, odd, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    table = pq.read_table(f"{odd}/message_payloads.parquet")
    size = -(-table.num_rows // 4)
    for i in range(4):  # one file for each micro-batch, with a restart after the second
        pq.write_table(table.slice(i * size, size), landing / f"part-{i}.parquet")
        if i % 2:
            src = spark.readStream.schema(smsg.PAYLOADS).option("maxFilesPerTrigger", "1").parquet(str(landing))
            run_to_end(smsg.flag_message_once_stream(src, "test_msg_once", str(tmp_path / "t"), str(tmp_path / "ck")))
    payloads = spark.read.parquet(f"{odd}/message_payloads.parquet")
    ids = messages.flag(messages.parse_messages(payloads), keep=["message_id"]).select("message_id").distinct()
    assert rows_of(spark.table("test_msg_once").select("message_id")) == rows_of(ids)


def test_small_batch_changes_only_its_keys(spark, tmp_path):
    # made-up log lines: the second file touches one user of three
    line = ('{{"ip":null,"user_id":"{}","lat":null,"lng":null,"timestamp":null,"http_request":null,'
            '"http_response":null,"num_bytes":{},"user_agent":null}}')
    landing = str(tmp_path / "landing")
    for users in (("a", "b", "c"), ("b",)):
        rows = [(i, "f", line.format(u, 5)) for i, u in enumerate(users)]
        spark.createDataFrame(rows, LINES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        src = spark.readStream.schema(LINES_SCHEMA).parquet(landing)
        run_to_end(slogs.user_traffic_stream(src, "test_user_changes", str(tmp_path / "t"), str(tmp_path / "ck")))
    assert sorted((r.user_id, r.page_views, r.total_bytes) for r in spark.table("test_user_changes").collect()) == [
        ("a", 1, 5), ("b", 2, 10), ("c", 1, 5)]
    assert spark.table("test_user_changes_batches").groupBy("batch_id").count().orderBy("batch_id").collect()[-1]["count"] == 1


def test_past_batches_are_merged_and_old_readers_keep_their_rows(spark, odd, tmp_path):
    landing = {name: tmp_path / name for name in ("web_log_lines", "message_payloads")}
    for folder in landing.values():
        folder.mkdir()
    pieces = [_split_table(f"{odd}/{name}.parquet", folder, 7) for name, folder in landing.items()]
    begun = None
    for i, files in enumerate(zip(*pieces)):  # one file for each micro-batch, and a restart after each
        for path, piece in files:
            pq.write_table(piece, path)
        lines = spark.readStream.schema(LINES_SCHEMA).parquet(str(landing["web_log_lines"]))
        run_to_end(slogs.user_traffic_stream(lines, "test_merged_users", str(tmp_path / "u"), str(tmp_path / "uck"), merge_after=2))
        payloads = read_messages(spark, "parquet", smsg.PAYLOADS, path=str(landing["message_payloads"]))
        run_to_end(smsg.trending_words_stream(payloads, "test_merged_words", str(tmp_path / "w"), str(tmp_path / "wck"), 5, merge_after=2))
        if i == 1:
            begun = spark.table("test_merged_users")
    users = rows_of(logs.user_traffic(spark.read.parquet(f"{odd}/web_log_lines.parquet")))
    assert rows_of(spark.table("test_merged_users")) == users
    assert rows_of(begun) == users  # a reader from before the merges still finds every partition
    for view in ("test_merged_users", "test_merged_words"):
        read = spark.table(view).inputFiles()
        assert {int(re.search(r"batch_id=(-?\d+)", f)[1]) for f in read} == {-6, 6}
    payloads = read_messages(spark, "parquet", smsg.PAYLOADS, path=str(landing["message_payloads"]))
    run_to_end(smsg.trending_words_stream(payloads, "test_unmerged_words", str(tmp_path / "o"), str(tmp_path / "ock"), 5))
    ranks = ("day", "trend_rank", "rise")
    assert rows_of(spark.table("test_merged_words").select(*ranks)) == rows_of(spark.table("test_unmerged_words").select(*ranks))


def test_trending_words_after_a_restart(spark, odd, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for path, piece in _split_table(f"{odd}/message_payloads.parquet", landing, 2):
        pq.write_table(piece, path)
        src = read_messages(spark, "parquet", smsg.PAYLOADS, path=str(landing))
        run_to_end(smsg.trending_words_stream(src, "test_trending", str(tmp_path / "t"), str(tmp_path / "ck")))
    used = collections.Counter()
    payloads = spark.read.parquet(f"{odd}/message_payloads.parquet").dropDuplicates(["message_id"])
    for r in messages.flag_messages(payloads).collect():
        used.update((r.created_at.date(), w) for w in set(re.split(r"\s+", (r.text or "").lower())) - {""})
    rises = collections.defaultdict(list)
    for (day, word), n in used.items():
        rises[day].append(n - used.get((day - dt.timedelta(days=1), word), 0))
    got = collections.defaultdict(list)
    for r in spark.table("test_trending").orderBy("day", "trend_rank").collect():
        got[r.day].append(r.rise)
        assert r.messages == used[r.day, r.word] and r.trend_rank == len(got[r.day])
        assert r.rise == r.messages - used.get((r.day - dt.timedelta(days=1), r.word), 0)
    assert got == {day: sorted(all_rises, reverse=True)[:20] for day, all_rises in rises.items()}


def test_pickup_demand_from_text_files(spark, tmp_path):
    # made-up ride lines: the second file repeats a pickup of the first and adds one in the same cell, late
    line = "{},1,{},{},2026-03-01T{}:10:00-05:00,1.5,0.1,{},1"
    files = [
        [line.format("r1", "40.58", "-73.981", "23", "pickup"), line.format("r2", "40.58", "-73.98", "23", "pickup"),
         line.format("r3", "40.58", "-73.981", "23", "enroute"), line.format("r4", "90.01", "0", "23", "pickup"), "", "ride_id,x"],
        [line.format("r1", "40.58", "-73.981", "23", "pickup"), line.format("r5", "40.589", "-73.9801", "23", "pickup")],
    ]
    landing = tmp_path / "landing"
    (landing / "day").mkdir(parents=True)
    for i, lines in enumerate(files):  # the stream stops after the first file
        (landing / "day" / f"{i}.csv").write_text("\n".join(lines) + "\n")
        src = lines_from_text(spark, str(landing), stream=True)
        run_to_end(srides.pickup_demand_stream(src, "test_demand", str(tmp_path / "t"), str(tmp_path / "ck")))
    got = sorted((str(r.hour), r.lat_cell, r.lng_cell, r.pickups) for r in spark.table("test_demand").collect())
    assert got == [("2026-03-02 04:00:00", 4058, -7399, 2), ("2026-03-02 04:00:00", 4058, -7398, 1)]


def test_rides_match_over_files_and_restarts(spark, tmp_path):
    # made-up ride lines, one file for each micro-batch, with a restart after every second one
    def point(ride, day, hour, status, x=1):
        return f"{ride},{x},40.{x},-73.9,2026-03-{day:02d}T{hour:02d}:00:00Z,1.5,0.1,{status},1"

    pickup, dropoff = point("r1", 1, 10, "pickup"), point("r1", 1, 11, "dropoff", 2)
    files = [
        [pickup, point("r2", 1, 12, "dropoff"), point("r3", 1, 9, "pickup"), point("r5", 1, 1, "pickup")],
        [pickup, dropoff, point("r4", 1, 12, "enroute"), point("r4", 1, 13, "enroute", 7)],  # a repeated pickup
        [dropoff, point("r2", 1, 11, "pickup"), point("r3", 2, 9, "dropoff")],  # the pickup comes late; exactly 24 hours
        [point("r5", 2, 2, "dropoff"), point("r6", 2, 9, "pickup", 3), "", "ride_id,x"],  # 25 hours
        [point("r7", 9, 10, "enroute")], [point("r8", 9, 10, "pickup")], [point("r8", 9, 10, "dropoff")],
        [point("r6", 9, 9, "dropoff")],
    ]
    landing = tmp_path / "landing"
    landing.mkdir()
    for i, lines in enumerate(files):
        (landing / f"{i}.csv").write_text("\n".join(lines) + "\n")
        os.utime(landing / f"{i}.csv", (1_700_000_000 + i, 1_700_000_000 + i))
        if i % 2:
            def stream():
                reader = spark.readStream.option("maxFilesPerTrigger", "1").text(str(landing))
                return reader.selectExpr("CAST(NULL AS BIGINT) AS line_id", "'' AS file_name", "value AS line")

            run_to_end(srides.match_rides_stream(stream(), "test_matches", str(tmp_path / "m"), str(tmp_path / "mck")))
            run_to_end(srides.silent_rides_stream(stream(), "test_silent", str(tmp_path / "s"), str(tmp_path / "sck")))
            if i == 1:
                early = {(r.ride_id, r.last_time.hour) for r in spark.table("test_silent").collect()}
                assert early == {("r3", 9), ("r5", 1)}
    got = sorted((r.ride_id, r.pickup_time.day, r.dropoff_time.day, r.dropoff_latitude) for r in spark.table("test_matches").collect())
    assert got == [("r1", 1, 1, 40.2), ("r2", 1, 1, 40.1), ("r3", 1, 2, 40.1), ("r8", 9, 9, 40.1)]
    silent = {(r.ride_id, r.last_time.hour, r.latitude) for r in spark.table("test_silent").collect()}
    assert silent == {("r4", 13, 40.7)}


def test_command_line_takes_new_messages_only(spark, sf001, tmp_path):
    from rivulet.__main__ import main

    landing = tmp_path / "landing"
    landing.mkdir()
    for path, piece in _split_table(f"{sf001}/message_payloads.parquet", landing, 2):
        pq.write_table(piece, path)
        main(["flag_messages", "parquet", "--option", f"path={landing}", "--table", "test_command_line_messages",
              "--checkpoint", str(tmp_path / "ck")])
    batch = messages.flag_messages(spark.read.parquet(f"{sf001}/message_payloads.parquet"))
    assert spark.table("test_command_line_messages").count() == batch.count()
