"""Unusual minutes, user sketches and page paths against DuckDB statements and brute force."""

import collections
import datetime as dt
import itertools
import json

import pytest

from rivulet.plans import log_patterns
from tests.oracle import assert_same, duck

LINES = "line_id long, file_name string, line string"


def line(second, user="u", request="GET / HTTP/1.1", **changes):
    """A made-up log line, ``second`` seconds after the start of March."""
    at = dt.datetime(2026, 3, 1) + dt.timedelta(seconds=second)
    return json.dumps({"ip": "1", "user_id": user, "lat": 1.0, "lng": 1.0, "timestamp": at.isoformat() + "Z", "http_request": request,
                       "http_response": 200, "num_bytes": 5, "user_agent": "x"} | changes)


def frame(spark, lines):
    return spark.createDataFrame([(i, "f", text) for i, text in enumerate(lines)], LINES)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_anomalies_match_statement(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same(log_patterns.traffic_anomalies_job(spark, folder), folder, log_patterns.TRAFFIC_ANOMALIES_SQL, ["web_log_lines"])


def test_planted_spike_and_silence(spark):
    lines = [line(60 * minute + i) for minute in range(240) for i in range({70: 40, 100: 0}.get(minute, 10))]
    got = {r.minute.hour * 60 + r.minute.minute: r for r in log_patterns.traffic_anomalies(frame(spark, lines)).collect()}
    assert len(got) == 1440 and {m for m, r in got.items() if r.unusual} == {70, 100}
    assert (got[70].page_views, got[70].usual_views, got[70].spread, got[100].page_views) == (40, 10.0, 1.0, 0)


def test_users_of_spans_within_bound(spark, sf001):
    got = {(r.first_day, r.last_day): r.users for r in log_patterns.unique_users_by_span_job(spark, sf001).collect()}
    want = {(a, b): n for a, b, n in duck(sf001, log_patterns.USERS_BY_SPAN_SQL, ["web_log_lines"])[1]}
    assert got.keys() == want.keys() and all(abs(got[k] - n) <= 0.05 * n for k, n in want.items())


def test_new_days_join_stored_sketches(spark, tmp_path):
    day = 86400
    for lines in ([line(i, f"u{i}") for i in range(3000)], [line(day + i, f"u{i}") for i in range(2000, 9000)],
                  [line(5, "late"), line(3 * day, None), line(4 * day, "u1")]):
        log_patterns.summarise_users(frame(spark, lines), "test_users_per_day", str(tmp_path / "users"))
    got = {(r.first_day.day, r.last_day.day): r.users for r in log_patterns.users_by_span(spark.table("test_users_per_day")).collect()}
    want = {(1, 1): 3001, (1, 2): 9001, (1, 5): 9001, (2, 2): 7000, (2, 5): 7001, (5, 5): 1}
    assert got.keys() == want.keys() and all(abs(got[k] - n) <= 0.05 * n for k, n in want.items())


def paths_by_hand(sessions):
    """Sessions that hold each path of two to four pages."""
    held = collections.Counter()
    for pages in sessions:
        held.update({p for k in (2, 3, 4) for p in itertools.combinations(pages, k)})
    return held


def test_paths_equal_brute_force(spark):
    visits = {  # user, then seconds and requests; made up, with a session across midnight and a page polled over and over
        "a": [(86000, "GET /a?x=1 H"), (86300, "GET /b H"), (86900, "GET /a H"), (87000, "GET /c H")],
        "b": [(0, "GET /a H"), (1, "GET"), (2, "GET /c H"), (1799, "GET /b H"), (3599, "GET /a H"), (3600, "GET /b H")],
        "c": [(i, "GET /b H") for i in range(20)] + [(30, "GET /c H"), (31, "GET /a H"), (32, "GET /b H")],
        None: [(10, "GET /b H"), (20, "GET  /x H"), (30, "GET ?q H"), (40, "GET /a H"), (50, None)],
    }
    lines = [line(s, user, request) for user, views in visits.items() for s, request in views]
    sessions = ["a b a c", "a c b", "a b", "b " * 20 + "c a b", "b a"]
    want = {" ".join("/" + p for p in path): (len(path), n, n / 5)
            for path, n in paths_by_hand([s.split() for s in sessions]).items() if n >= 2}
    got = log_patterns.frequent_page_paths(frame(spark, [*lines, lines[0], lines[3], "", "{}"])).collect()
    assert {r.path: (r.pages, r.sessions, r.share) for r in got} == want and len(got) == len(want)


def test_paths_of_the_log_equal_brute_force(spark, sf001):
    sessions = [r.pages for r in log_patterns.session_pages(spark.read.parquet(f"{sf001}/web_log_lines.parquet")).collect()]
    least = max(2, -(-len(sessions) // 1000))
    want = {" ".join(p): n for p, n in paths_by_hand(sessions).items() if n >= least}
    assert {r.path: r.sessions for r in log_patterns.frequent_page_paths_job(spark, sf001).collect()} == want


def test_views_move_once_for_all_that_is_done_within_a_day(spark, sf001):
    parts = log_patterns.session_parts(spark.read.parquet(f"{sf001}/web_log_lines.parquet"))
    plan = parts._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Exchange hashpartitioning(user_id" in plan


def test_sessions_of_odd_views(spark):
    midnight = 86400
    visits = [  # made up: seconds, user and request
        *[(midnight - 3 + i, "polls", "GET /p H") for i in range(12)], (midnight + 1000, "polls", "GET /q H"),
        *[(day * midnight - 600, "stays", f"GET /{day} H") for day in (1, 2)], (midnight + 600, "stays", "GET /late H"),
        (5, None, "GET /a H"), (5, None, "GET /b H"), (1804, None, None), (3603, None, "GET /c H"), (5403, None, "GET /d H"),
        (7, "", "GET ?x H")]
    lines = [line(*visit) for visit in visits]
    rows = [(None if i == 20 else i, "f", text) for i, text in enumerate([*lines, *reversed(lines), "", "{}"])]
    got = log_patterns.session_pages(spark.createDataFrame(rows, LINES)).collect()
    start = dt.datetime(2026, 3, 1)
    want = {("polls", midnight - 3): ["/p"] * 7 + ["/q"], ("stays", midnight - 600): ["/1", "/late"], ("stays", 2 * midnight - 600): ["/2"],
            (None, 5): ["/a", "/b", "/c"], (None, 5403): ["/d"], ("", 7): []}
    assert {(r.user_id, int((r.session_start - start).total_seconds())): r.pages for r in got} == want and len(got) == len(want)


def test_no_lines_no_patterns(spark):
    none = frame(spark, ["", "{}"])
    assert log_patterns.frequent_page_paths(none).count() == log_patterns.traffic_anomalies(none).count() == 0
