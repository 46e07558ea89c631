"""Operators checked against brute force on small frames built here, with
odd rows (null keys, null values, ties) and a hot key spread over many
input partitions."""

import random
from collections import Counter

import pytest

from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions.text import contains_any, read_decimal, read_integer, year_text
from rivulet.functions.time import parse_iso_time, parse_log_time, window_label
from rivulet.operators.hooks import aggregate_with, map_column
from rivulet.operators.ranking import rank_with_running_stats, top_k, top_k_per_group
from rivulet.operators.records import parse_json
from rivulet.schemas import ACCESS_LOG, struct


def _frame(spark, parts=7):
    rng = random.Random(7)
    rows = []
    for i in range(600):
        g = "hot" if i % 3 else rng.choice(["a", "b", None])  # one key holds two thirds
        v = rng.choice([None, 1, 2, 2, 3, 5, 5, 5, 8])
        rows.append((i, g, v))
    return spark.createDataFrame(rows, "id int, g string, v int").repartition(parts), rows


def test_rank_with_running_stats_matches_brute_force(spark):
    df, rows = _frame(spark)
    out = rank_with_running_stats(df, ["g"], "v", rank="r", min_of="v", max_of="v", avg_of="v").collect()
    assert len(out) == len(rows)
    groups = {}
    for _, g, v in rows:
        groups.setdefault(g, []).append(v)
    ranks = {}
    for r in out:
        vals = [x for x in groups[r.g] if x is not None]
        cover = vals if r.v is None else [x for x in vals if x >= r.v]
        assert r.running_min == (min(cover) if cover else None)
        assert r.running_max == (max(cover) if cover else None)
        assert (r.running_avg is None and not cover) or abs(r.running_avg - sum(cover) / len(cover)) < 1e-9
        ranks.setdefault(r.g, []).append((r.r, r.v))
    for g, rv in ranks.items():
        rv.sort()
        assert [r for r, _ in rv] == list(range(1, len(rv) + 1))
        ordered = [v for _, v in rv]
        assert ordered == sorted(ordered, key=lambda v: (v is None, -(v or 0)))


@pytest.fixture
def many_ranges(spark):
    """Small inputs keep all their shuffle partitions."""
    changed = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "13"}
    old = {k: spark.conf.get(k) for k in changed}
    for k, v in changed.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("values,number", [
    ([None, 1, 2, 2, 3, 5, 5, 5, 8], "int"), ([7], "int"), ([None, None, 4], "int"), (list(range(300)), "int"),
    ([None, 1, 2, 2, 3], "double")])
def test_ranks_and_stats_run_on_over_ranges(spark, many_ranges, values, number):
    rng = random.Random(3)
    rows = [(i % 700, rng.choice(["hot", "hot", "hot", "a", None]), rng.choice([None, 1]), rng.choice(values), rng.choice([None, -4, 0, 9]))
            for i in range(900)]
    rows += rows[:1] * 200  # one row over and over
    df = spark.createDataFrame(rows, "id int, g string, h int, v int, w int").repartition(5)
    df = df.withColumns({c: F.col(c).cast(number) for c in ("v", "w")})
    ranked = rank_with_running_stats(df, ["g", "h"], "v", rank="r", min_of="w", max_of="w", avg_of="w")
    assert ranked.columns == ["id", "g", "h", "v", "w", "running_min", "running_max", "running_avg", "r"]
    out = ranked.collect()
    assert Counter(rows) == Counter(tuple(r)[:5] for r in out)
    groups = {}
    for r in out:
        groups.setdefault((r.g, r.h), []).append(r)
    for group in groups.values():
        group.sort(key=lambda r: r.r)
        assert [r.r for r in group] == list(range(1, len(group) + 1))
        assert [r.v for r in group] == sorted([r.v for r in group], key=lambda v: (v is None, -(v or 0)))
        for r in group:
            cover = [x.w for x in group if x.w is not None and (r.v is None or (x.v is not None and x.v >= r.v))]
            want = (min(cover), max(cover), sum(cover) / len(cover)) if cover else (None, None, None)
            assert (r.running_min, r.running_max, r.running_avg) == want


def test_ranked_rows_do_not_move_to_meet_their_totals(spark):
    df, _ = _frame(spark)
    plan = rank_with_running_stats(df, ["g"], "v", min_of="v")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and plan.count("BroadcastHashJoin") == 1


def test_top_k_per_group_matches_brute_force(spark):
    df, rows = _frame(spark)
    got = {}
    for r in top_k_per_group(df, ["g"], "v", 4, rank="rk").collect():
        got.setdefault(r.g, []).append((r.rk, r.v))
    for g in {g for _, g, _ in rows}:
        vals = sorted((v for _, gg, v in rows if gg == g), key=lambda v: (v is None, -(v or 0)))[:4]
        assert [v for _, v in sorted(got[g])] == vals
        assert [rk for rk, _ in sorted(got[g])] == list(range(1, len(vals) + 1))


def test_top_k_nulls_last(spark):
    df = spark.createDataFrame([(1, None), (2, 5), (3, 5), (4, 1)], "id int, s int")
    assert [r.id for r in top_k(df, "s", 3, ["id"]).collect()] == [2, 3, 4]


def test_aggregate_with_is_exact_above_2_53(spark):
    big = 2 ** 60
    df = spark.createDataFrame([("u", big), ("u", 3), ("u", None), ("w", None), (None, 1)],
                               "k string, x bigint").repartition(3)
    total = lambda s: int(s.sum()) if len(s) else None
    got = {r.k: r.t for r in aggregate_with(df, ["k"], "x", total, total, "t").collect()}
    assert got == {"u": big + 3, "w": None, None: 1}


def test_aggregate_with_counts_over_partitions(spark):
    df = spark.range(500).selectExpr("id % 2 AS k", "id AS x").repartition(7)
    got = {r.k: r.n for r in aggregate_with(df, ["k"], "x", len, lambda s: int(s.sum()), "n").collect()}
    assert got == {0: 250, 1: 250}


def test_map_column(spark):
    df = spark.createDataFrame([("2016-02-01",), (None,), ("2016/03/18",)], "d string")
    got = [r.y for r in map_column(df, "d", lambda d: None if d is None else d.split("-")[0], "y").collect()]
    native = [r.y for r in df.select(year_text("d").alias("y")).collect()]
    assert got == native == ["2016", None, "2016/03/18"]


def test_scalar_functions(spark):
    df = spark.createDataFrame([("begun", " 12 ", "05/Mar/2021:01:02:03", "2021-03-04T10:00:59.999999Z")],
                               "t string, n string, lt string, it string")
    r = df.select(
        contains_any("t", ["gun"]).alias("a"), contains_any(F.lit("Gun"), ["gun"]).alias("b"),
        contains_any(F.lit(None).cast("string")).alias("c"), read_decimal("n").alias("d"),
        read_decimal("n", trim=True).alias("e"), read_integer(F.lit("1,299")).alias("f"),
        parse_log_time("lt").alias("g"), window_label(F.window(parse_iso_time("it"), "60 seconds").start).alias("h"),
        read_decimal(F.lit("NaN")).alias("i"),
    ).first()
    assert (r.a, r.b, r.c, r.d, r.e, r.f, r.i) == (True, False, False, None, 12.0, None, None)
    assert str(r.g) == "2021-03-05 01:02:03" and r.h == "2021-03-04T10:00:00"


# Made-up log lines for the test: an extra key, a missing key, explicit
# nulls, quoted numbers, a fraction, truncated JSON, an array, an empty line.
LOG_LINES = [
    '{"ip":"1","user_id":"u","lat":null,"lng":null,"timestamp":"2026-03-01T00:00:00Z","http_request":"GET /",'
    '"http_response":"200","num_bytes":"87","user_agent":"x"}',
    '{"ip":"1","user_id":"u","lat":1,"lng":2,"timestamp":"2026-03-01T00:00:00Z","http_request":"GET /",'
    '"http_response":200,"num_bytes":119,"user_agent":"x","referrer":"r"}',
    '{"ip":"1","user_id":"u","lat":1,"lng":2,"timestamp":"2026-03-01T00:00:00Z","http_request":"GET /",'
    '"http_response":200,"num_bytes":119}',
    '{"ip":"1","num_bytes":1.5}',
    '{"ip":"1","num_bytes":"x"}',
    '{"ip": "1", "user',
    '[1]',
    '',
]


def test_json_reading_rules(spark):
    df = spark.createDataFrame(list(enumerate(LOG_LINES)), "line_id int, line string")
    lenient = {r.line_id: r for r in parse_json(df, ACCESS_LOG, lenient=("lat", "lng")).collect()}
    strict = {r.line_id: r for r in parse_json(df, ACCESS_LOG, exact_keys=True, lenient=("lat", "lng")).collect()}
    assert [i for i in sorted(lenient) if lenient[i]._error] == [3, 4, 5, 6, 7]
    assert [i for i in sorted(strict) if strict[i]._error] == [1, 2, 3, 4, 5, 6, 7]
    assert lenient[0].num_bytes == 87 and lenient[0].http_response == 200 and lenient[0].lat is None
    assert lenient[2].user_agent is None


def test_event_time_and_window_helpers(spark):
    from rivulet.functions.time import with_event_time, with_window
    from rivulet.operators.aggregate import count_per_window

    # event times at the edges of minutes, one unreadable
    df = spark.createDataFrame([("2021-03-04T10:00:59.999999Z",), ("2021-03-04T10:01:00Z",),
                                ("2021-03-04T10:03:00+00:00",), ("not-a-time",)], "ts string")
    stamped = with_window(with_event_time(df, "ts"), "event_time")
    # a record without an event time falls in no window
    assert stamped.count() == 3
    counts = sorted((str(r.window.start), r.page_views) for r in count_per_window(stamped, "event_time").collect())
    assert counts == [("2021-03-04 10:00:00", 1), ("2021-03-04 10:01:00", 1), ("2021-03-04 10:03:00", 1)]


def test_filter_below_drops_limit_and_nulls(spark):
    from rivulet.operators.filters import filter_below, filter_year

    df = spark.createDataFrame([(119,), (120,), (None,), (-5,)], "num_bytes bigint")
    assert sorted(r.num_bytes for r in filter_below(df, "num_bytes").collect()) == [-5, 119]
    dates = spark.createDataFrame([("2016-01-02",), ("2016/03/18",), (None,), ("2015-12-31",), ("x-2016",)], "d string")
    assert [r.d for r in filter_year(dates, "d", 2016).collect()] == ["2016-01-02"]


def test_conform_flags_values_that_do_not_fit(spark):
    from rivulet.operators.records import conform

    df = spark.createDataFrame([("1", "2.5", "a"), ("x", None, "b")], "n string, v string, s string")
    out = {r.s: r for r in conform(df, struct(("n", T.LongType()), ("v", T.DoubleType())), keep=["s"]).collect()}
    assert out["a"].n == 1 and out["a"].v == 2.5 and out["a"]._error is None
    assert out["b"].n is None and "n" in out["b"]._error


def test_expand_records_runs_a_generator(spark):
    from rivulet.operators.hooks import expand_records

    class Repeat:
        def eval(self, word, times):
            for i in range(times):
                yield word, i

    df = spark.createDataFrame([("a", 2), ("b", 0), ("c", 1)], "w string, n int")
    got = sorted(tuple(r) for r in expand_records(df, Repeat, "word string, i int", ["w", "n"]).collect())
    assert got == [("a", 0), ("a", 1), ("c", 0)]


def test_map_records_drops_and_keeps_exact_integers(spark):
    from rivulet.operators.hooks import map_records

    big = 2 ** 62 + 1
    df = spark.createDataFrame([(big, "x"), (5, None), (None, "z")], "n bigint, s string")
    out = map_records(df, lambda r: None if r["n"] is None else {"n": r["n"], "s": r["s"]},
                      struct(("n", T.LongType()), ("s", T.StringType())))
    assert sorted((r.n, r.s) for r in out.collect()) == [(5, None), (big, "x")]


def test_running_stats_with_many_distinct_values_in_a_hot_group(spark):
    rng = random.Random(11)
    rows = [(i, "hot" if i % 4 else rng.choice(["a", None]), rng.choice([None] + list(range(400))))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "id int, g string, v int").repartition(5)
    out = rank_with_running_stats(df, ["g"], "v", rank="r", min_of="v", max_of="v", avg_of="v").collect()
    assert len(out) == len(rows)
    import bisect

    groups = {}
    for _, g, v in rows:
        groups.setdefault(g, []).append(v)
    ordered = {g: sorted(x for x in vs if x is not None) for g, vs in groups.items()}
    prefix = {g: [0] + [sum(o[i:]) for i in range(len(o))] for g, o in ordered.items()}
    seen = {}
    for r in out:
        o = ordered[r.g]
        lo = 0 if r.v is None else bisect.bisect_left(o, r.v)
        cover = o[lo:]
        assert (r.running_min, r.running_max) == (cover[0], cover[-1])
        assert abs(r.running_avg - prefix[r.g][lo + 1] / len(cover)) < 1e-9
        above = len(o) if r.v is None else len(o) - bisect.bisect_right(o, r.v)
        ties = groups[r.g].count(r.v) if r.v is not None else groups[r.g].count(None)
        assert above < r.r <= above + ties
        seen.setdefault(r.g, set()).add(r.r)
    assert all(s == set(range(1, len(groups[g]) + 1)) for g, s in seen.items())


def test_only_one_whole_object_with_whole_numbers_is_accepted(spark):
    # made-up lines
    lines = {'{"ip": "1"}': None, '{"ip": "1"} \r': None, '{"ip": "1", "num_bytes": "87"}': None, "{}": None,
             '{"ip": "1"} junk': "not a JSON object", '{"ip": "1"} {"ip": "2"}': "not a JSON object",
             '{"ip": "1"},{"ip": "2"}': "not a JSON object", "": "not a JSON object", "[1]": "not a JSON object",
             "null": "not a JSON object", "7": "not a JSON object", '{"ip": "1"': "not a JSON object",
             '[{"ip": "1"}]': "not a JSON object",
             '{"num_bytes": "87\\n"}': "num_bytes is not a valid bigint"}
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    assert {r.line: r._error for r in parse_json(df, ACCESS_LOG).collect()} == lines


def test_line_break_in_a_number_field_is_rejected(spark):
    from rivulet.operators.records import parse_delimited

    # made-up lines: the second ends in a carriage return, the third has a line break in an extra field
    df = spark.createDataFrame([("1,2",), ("1,2\r",), ("1,2,x\ny",)], "line string")
    errors = [r._error for r in parse_delimited(df, struct(("a", T.LongType()), ("b", T.LongType()))).collect()]
    assert errors[0] is None and errors[1] and errors[2] is None
