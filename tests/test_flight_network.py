"""Landings, connections and central airports against their DuckDB statements, by hand and by plain iteration."""

import collections

import pytest

from rivulet.operators.graph import centrality, connected
from rivulet.operators.temporal import last_before
from rivulet.plans import flight_network
from tests.oracle import assert_same
from pyspark.sql import functions as F

FLIGHTS = "date string, airlines string, flight_number string, origin string, destination string, departure string, " \
          "departure_delay string, arrival string, arrival_delay string, air_time string, distance string"


def flight(day, origin, destination, departure, arrival, delay="0.00"):
    return f"2026-03-{day:02d}", "1", "7", origin, destination, departure, None, arrival, delay, None, None


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_jobs_match_statements(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same(flight_network.last_landing_delay_job(spark, folder), folder, flight_network.LAST_LANDING_DELAY_SQL, ["flights"])
    assert_same(flight_network.flight_connections_job(spark, folder), folder, flight_network.FLIGHT_CONNECTIONS_SQL, ["flights"])


def test_last_landing_by_hand(spark):
    # made-up flights: a landing in the very minute of a departure is too late for it; one of days ago counts
    rows = [flight(1, "A", "B", "2300", "0010", "5.00"), flight(1, "C", "B", "2200", "0010", "9.00"), flight(1, "C", "B", "2200", None),
            flight(2, "B", "A", "0010", "0100"), flight(2, "B", "A", "0011", "0100"), flight(5, "B", "Z", "1200", "2400", None),
            flight(6, "Z", "A", "0001", "0002")]
    got = {(r.date.day, r.origin, r.departure): (r.minutes_since_landing, r.landed_delay)
           for r in flight_network.last_landing_delay(spark.createDataFrame(rows, FLIGHTS)).collect()}
    assert got == {(1, "A", 2300): (None, None), (1, "C", 2200): (None, None), (2, "B", 10): (None, None), (2, "B", 11): (1, 9.0),
                   (5, "B", 1200): (3 * 1440 + 710, 9.0), (6, "Z", 1): (1, None)}


def test_connection_borders(spark):
    # made-up flights: 44, 45, 240 and 241 minutes to change, across midnight; the repeated row is one flight
    rows = [flight(1, "A", "B", "2200", "2300")] * 2 + [
        flight(1, "B", "C", "2344", "2350"), flight(1, "B", "D", "2345", "2350"), flight(2, "B", "D", "0300", "0400"),
        flight(2, "B", "E", "0301", "0400"), flight(2, "B", "A", "0200", "0300")]
    got = flight_network.flight_connections(spark.createDataFrame(rows, FLIGHTS)).collect()
    assert [tuple(r) for r in got] == [("A", "B", "D", 2)]


def test_centrality_equals_plain_iteration(spark, odd):
    links = collections.Counter((r.origin, r.destination) for r in spark.read.parquet(f"{odd}/flights.parquet").collect())
    links |= {("nowhere else", "dead end"): 3, ("dead end 2", "dead end 2"): 1, ("ABC", "dead end"): 1}
    nodes = sorted({n for link in links for n in link})
    out = collections.Counter()
    for (a, _), w in links.items():
        out[a] += w
    want = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(300):
        idle = sum(want[n] for n in nodes if not out[n])
        new = dict.fromkeys(nodes, (0.15 + 0.85 * idle) / len(nodes))
        for (a, b), w in links.items():
            new[b] += 0.85 * want[a] * w / out[a]
        want = new
    frame = spark.createDataFrame([(*link, w) for link, w in links.items()], "source string, target string, weight long")
    got = {r.node: r.score for r in centrality(frame).collect()}
    assert got.keys() == want.keys() and sum(got.values()) == pytest.approx(1)
    assert all(got[n] == pytest.approx(want[n], rel=1e-4) for n in nodes)
    assert centrality(frame.where("false")).count() == 0


def test_connected_follows_long_chains(spark):
    pairs = [(i, i + 1) for i in range(100) if i != 60] + [(200, 201)]
    links = spark.createDataFrame(pairs + [(b, a) for a, b in pairs], "a long, b long")
    nodes = spark.createDataFrame([(n,) for n in [*range(101), 200, 201, 300]], "node long")
    assert {r.node: r.root for r in connected(nodes, links).collect()} == {
        **{n: 0 for n in range(61)}, **{n: 61 for n in range(61, 101)}, 200: 200, 201: 200, 300: 300}


def test_last_before_across_slices(spark):
    rows = [("a", 1, 10), ("a", 2, None), ("a", 25, None), ("a", 26, 7), ("a", 27, 8), (None, 3, 1), (None, 40, None)]
    frame = spark.createDataFrame(rows, "k string, at long, v long")
    for including in (False, True):
        got = {(r.k, r.at): r.before for r in last_before(
            frame, ["k"], F.floor(F.col("at") / 10), ["at"], F.col("v"), "before", including).collect()}
        want, last = {}, {}
        for k, at, v in rows:
            if including and v is not None:
                last[k] = v
            want[k, at] = last.get(k)
            last[k] = last.get(k) if v is None else v
        assert got == want
