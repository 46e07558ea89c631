"""Access-log jobs against DuckDB statements of the same rules, on the
regular tables and on the copy with odd rows (nulls, repeats, bad lines)."""

import pytest
from pyspark.sql import functions as F

from rivulet.plans import logs
from tests.oracle import assert_same, rows_of

T = ["web_log_lines"]

CASES = [
    (logs.user_traffic_job, logs.USER_TRAFFIC_SQL),
    (logs.minute_traffic_job, logs.MINUTE_TRAFFIC_SQL),
    (logs.five_minute_traffic_job, logs.FIVE_MINUTE_TRAFFIC_SQL),
    (logs.small_response_user_traffic_job, logs.SMALL_RESPONSE_USER_TRAFFIC_SQL),
    (logs.user_minute_traffic_job, logs.USER_MINUTE_TRAFFIC_SQL),
    (logs.status_minute_traffic_job, logs.STATUS_MINUTE_TRAFFIC_SQL),
    (logs.user_daily_traffic_job, logs.USER_DAILY_TRAFFIC_SQL),
    (logs.log_load_job, logs.LOG_LOAD_SQL),
    (logs.log_load_by_day_job, logs.LOG_BY_DAY_SQL),
    (logs.log_branch_job, logs.SMALL_RESPONSES_SQL),
    (logs.record_map_small_responses_job, logs.SMALL_RESPONSES_SQL),
    (logs.window_label_generator_job, logs.MINUTE_TRAFFIC_SQL),
    (logs.user_bytes_callable_job, logs.USER_TOTAL_BYTES_SQL),
    (logs.log_arrival_lateness_job, logs.ARRIVAL_LATENESS_SQL),
    (logs.log_duplicate_deliveries_job, logs.DUPLICATE_DELIVERIES_SQL),
    (logs.hourly_error_share_job, logs.HOURLY_ERROR_SHARE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql, T)


@pytest.mark.parametrize("job,sql", CASES[:9], ids=[c[0].__name__ for c in CASES[:9]])
def test_matches_oracle_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql, T)


def test_quarantine_is_the_complement(spark, sf001):
    q = logs.log_load_quarantine_job(spark, sf001)
    assert_same(q, sf001, logs.LOG_QUARANTINE_SQL, T, ["line_id", "file_name", "line"])
    assert q.where(F.col("error").isNull() | (F.col("error") == "")).count() == 0
    loaded = logs.log_load_job(spark, sf001).count()
    total = spark.read.parquet(f"{sf001}/web_log_lines.parquet").count()
    assert loaded + q.count() == total


def test_request_ranking(spark, sf001):
    got = logs.user_request_ranking_job(spark, sf001)
    # running statistics are fixed; ranks are fixed up to order among ties
    assert_same(got, sf001, logs.USER_REQUEST_RANKING_SQL, T,
                ["line_id", "user_id", "num_bytes", "min_bytes", "max_bytes", "avg_bytes"])
    by_value = rows_of(got.groupBy("user_id", "num_bytes").agg(
        F.min("request_rank").alias("lo"), F.max("request_rank").alias("hi"), F.count("*").alias("n")))
    from tests.oracle import duck
    _, exp = duck(sf001, logs.USER_REQUEST_RANKING_SQL, T)
    import collections
    ranks = collections.defaultdict(list)
    for r in exp:
        ranks[(r[1], r[2])].append(r[3])
    for user, nb, lo, hi, n in by_value:
        assert (lo, hi, n) == (min(ranks[(user, nb)]), max(ranks[(user, nb)]), len(ranks[(user, nb)]))


def test_top_users_by_bytes(spark, sf001):
    got = rows_of(logs.top_users_by_bytes_job(spark, sf001))
    full = sorted(rows_of(logs.user_traffic_job(spark, sf001)), key=lambda r: -(r[2] or -1))
    assert len(got) == min(20, len(full))
    cutoff = full[len(got) - 1][2]
    assert all((r[2] or -1) >= (cutoff or -1) for r in got)
    assert {r[0] for r in full if (r[2] or -1) > (cutoff or -1)} <= {r[0] for r in got}


def test_approximate_statistics(spark, sf001):
    from tests.oracle import duck

    approx = {r[0]: r[1] for r in rows_of(logs.minute_unique_users_job(spark, sf001))}
    _, exact = duck(sf001, logs.LOG_RECORDS_SQL + "SELECT minute, COUNT(DISTINCT user_id) FROM timed GROUP BY 1", T)
    assert len(approx) == len(exact)
    for minute, n in exact:
        assert abs(approx[minute] - n) <= 0.1 * n and (approx[minute] == 0) == (n == 0)

    q = {r[0]: r[1:] for r in rows_of(logs.user_bytes_quantiles_job(spark, sf001))}
    _, values = duck(sf001, logs.LOG_RECORDS_SQL + "SELECT user_id, list_sort(list(num_bytes)) FROM strict GROUP BY 1",
                     T)
    import math
    for user, v in values:
        v = [x for x in v if x is not None]
        med, p95 = q[user]
        if not v:
            assert med is None and p95 is None
            continue
        tol = max(1, 0.01 * len(v))
        for got, p in ((med, 0.5), (p95, 0.95)):
            target = math.ceil(p * len(v))
            positions = [i + 1 for i, x in enumerate(v) if x == got]
            assert positions and min(abs(pos - target) for pos in positions) <= tol


def _brute_lines(data_dir):
    import re

    import pyarrow.parquet as pq

    t = pq.read_table(f"{data_dir}/web_log_lines.parquet").to_pylist()
    pat = re.compile(r"logs/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+/access-([0-9]{2})[.]jsonl$")
    for r in t:
        m = pat.search(r["file_name"])
        r["arrival"] = None
        if m:
            import datetime as dt
            r["arrival"] = dt.datetime(int(m[1]), int(m[2]), int(m[3]), int(m[4]))
    return t


def test_duplicate_deliveries_brute_force(spark, sf001, odd):
    for d in (sf001, odd):
        rows = [r for r in _brute_lines(d) if r["line"] != ""]
        first = {}
        for r in sorted(rows, key=lambda r: r["line_id"]):
            first.setdefault(r["line"], r["line_id"])
        import collections
        expect = collections.defaultdict(lambda: [0, 0])
        for r in rows:
            day = r["arrival"].date() if r["arrival"] else None
            expect[day][0] += 1
            expect[day][1] += r["line_id"] != first[r["line"]]
        got = {r.arrival_date: [r.lines, r.duplicate_lines] for r in logs.log_duplicate_deliveries_job(spark, d).collect()}
        assert got == dict(expect)


def test_arrival_lateness(spark, sf001):
    from tests.oracle import duck

    _, recs = duck(sf001, logs.LOG_RECORDS_SQL + "SELECT line_id, event_epoch FROM loaded WHERE event_epoch IS NOT NULL",
                   ["web_log_lines"])
    epoch = dict(recs)
    import collections
    import datetime as dt
    expect = collections.defaultdict(lambda: [0, 0, None])
    for r in _brute_lines(sf001):
        if r["line_id"] not in epoch:
            continue
        a = r["arrival"]
        day = a.date() if a else None
        e = expect[day]
        e[0] += 1
        if a is not None:
            arr = int(a.replace(tzinfo=dt.timezone.utc).timestamp())
            if epoch[r["line_id"]] < arr:
                e[1] += 1
                m = (arr + 3600 - epoch[r["line_id"]]) / 60.0
                e[2] = m if e[2] is None else max(e[2], m)
    got = {r.arrival_date: [r.lines, r.late_lines, r.max_late_minutes] for r in logs.log_arrival_lateness_job(spark, sf001).collect()}
    assert got.keys() == expect.keys()
    for k, v in expect.items():
        assert got[k][:2] == v[:2] and (v[2] is None) == (got[k][2] is None)
        assert v[2] is None or abs(got[k][2] - v[2]) < 1e-6
    assert sum(v[1] for v in expect.values()) > 0


def test_traffic_loads_account_for_every_line(spark, odd, tmp_path):
    lines = spark.read.parquet(f"{odd}/web_log_lines.parquet")
    for load in (logs.load_user_traffic, logs.load_minute_traffic):
        name = load.__name__
        load(lines, f"t_{name}", str(tmp_path / name), str(tmp_path / f"{name}_rejected"))
        rejected = spark.read.parquet(str(tmp_path / f"{name}_rejected"))
        views = spark.table(f"t_{name}").agg(F.sum("page_views")).first()[0]
        assert views + rejected.count() == lines.count() and rejected.where("error IS NULL OR line IS NULL").count() == 0


def test_traffic_by_hand(spark):
    # made-up log lines of two users, one of them without bytes, and a line without all keys
    line = ('{{"ip":null,"user_id":"{}","lat":null,"lng":null,"timestamp":"{}","http_request":null,'
            '"http_response":200,"num_bytes":{},"user_agent":null}}')
    rows = [line.format("a", "2026-03-01T00:00:59.9Z", 5), line.format("a", "2026-03-01T02:01:00+02:00", '"7"'),
            line.format("b", "2026-03-01T00:01:59Z", "null"), '{"user_id":"a","num_bytes":9}']
    df = spark.createDataFrame([(x,) for x in rows], "line string")
    assert sorted(tuple(r) for r in logs.user_traffic(df).collect()) == [("a", 2, 12, 7, 5), ("b", 1, None, None, None)]
    assert sorted(tuple(r) for r in logs.minute_traffic(df).collect()) == [(1, "2026-03-01T00:00:00"), (2, "2026-03-01T00:01:00")]


def test_lateness_covers_the_whole_hour_of_arrival(spark):
    # made-up: written at 01:50, arrived between 03:00 and 04:00, so up to 130 minutes late
    df = spark.createDataFrame([(1, "logs/2026/03/01/node-1/access-03.jsonl", '{"timestamp":"2026-03-01T01:50:00Z"}')],
                               "line_id long, file_name string, line string")
    assert logs.arrival_lateness(df).first().max_late_minutes == 130


def test_sessions_by_hand(spark):
    # made-up log lines: a pause of exactly half an hour, a session over midnight, a repeated line, a user without id
    line = ('{{"ip":null,"user_id":{},"lat":null,"lng":null,"timestamp":"{}","http_request":null,'
            '"http_response":200,"num_bytes":{},"user_agent":null}}')
    rows = [('"a"', "2026-03-01T23:50:00Z", 1), ('"a"', "2026-03-02T00:10:00.5Z", 2), ('"a"', "2026-03-02T00:10:00Z", 4),
            ('"a"', "2026-03-02T00:40:00Z", 8), ("null", "2026-03-01T10:00:00Z", "null")]
    df = spark.createDataFrame([(line.format(*r),) for r in rows], "line string")
    got = sorted((r.user_id or "", str(r.session_start), r.duration_seconds, r.page_views, r.total_bytes)
                 for r in logs.user_sessions(df).collect())
    assert got == [("", "2026-03-01 10:00:00", 0, 1, None), ("a", "2026-03-01 23:50:00", 1200, 3, 7),
                   ("a", "2026-03-02 00:40:00", 0, 1, 8)]


def test_sessions_hold_every_view(spark, odd):
    lines = spark.read.parquet(f"{odd}/web_log_lines.parquet")
    views = logs.user_sessions(lines).agg(F.sum("page_views")).first()[0]
    assert views == logs.access_records(lines, strict=True, with_time=True).count()


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_retention_matches_statement(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same(logs.user_retention_job(spark, folder), folder, logs.USER_RETENTION_SQL, ["web_log_lines"])


def test_log_files_are_reconciled(spark, tmp_path):
    # made-up log files: a good line, one with a carriage return inside, a broken one and an empty one
    folder = tmp_path / "in put+"
    for name, text in {"a/x 1.jsonl": '{"ip":"1"}\n{"ip":\r"2"}\n{"ip"\n\n', "b.jsonl": "[1]\n", "c%41.jsonl": '{"num_bytes":"5"}\n'}.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    for _ in range(2):  # a rerun replaces the rows
        got = logs.load_log_files(spark, str(folder), "test_log_files", str(tmp_path / "rejected"), str(tmp_path / "table"))
        assert sorted(map(tuple, got.collect())) == [("a/x 1.jsonl", 4, 2, 2), ("b.jsonl", 1, 0, 1), ("c%41.jsonl", 1, 1, 0)]
        assert spark.table("test_log_files").count() == 3
    rejected = spark.read.parquet(str(tmp_path / "rejected"))
    assert rejected.where("error IS NOT NULL AND file_name IS NOT NULL").count() == 3


def test_command_line_loads_log_files(spark, tmp_path, capsys):
    from rivulet.__main__ import main

    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.jsonl").write_text('{"ip":"1"}\nno record\n')
    main(["load_log_files", str(tmp_path / "in"), "--table", "test_command_line_logs"])
    assert spark.table("test_command_line_logs").count() == 1
    assert "1 rows" in capsys.readouterr().out
