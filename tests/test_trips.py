"""Station balance against its DuckDB statement and by hand."""

import datetime as dt

import pytest

from rivulet.plans import trips
from tests.oracle import assert_same


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_station_balance_matches_statement(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same(trips.station_balance_job(spark, folder), folder, trips.STATION_BALANCE_SQL, ["bike_trips"])


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_relocations_match_statement(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same(trips.bike_relocations_job(spark, folder), folder, trips.BIKE_RELOCATIONS_SQL, ["bike_trips"])


def test_relocations_by_hand(spark):
    # made-up trips of one bike: carried from 2 to 3 over a month's end, then lost and found at 5
    at = [dt.datetime(2026, m, d, tzinfo=dt.timezone.utc) for m, d in ((1, 1), (1, 9), (3, 1), (3, 2), (3, 3))]
    rows = [("b", at[0], 1, 1, 2), ("b", at[1], 2, 2, 2), ("b", at[2], 3, 3, 4), ("b", at[3], 4, 4, None), ("b", at[4], 5, 5, 5)]
    df = spark.createDataFrame(rows, "bike_id string, start_time timestamp, trip_id long, start_station_id long, end_station_id long")
    assert [tuple(r) for r in trips.bike_relocations(df).collect()] == [(2, 3, 1)]


def test_station_balance_by_hand(spark):
    # made-up trips: one ends in the next hour, one where it began, one never
    at = [dt.datetime(2026, 3, 1, 10, m, tzinfo=dt.timezone.utc) for m in (0, 30, 59)]
    df = spark.createDataFrame([(1, at[0], 2, 60), (1, at[1], 1, 5), (2, at[2], None, 5)],
                               "start_station_id long, start_time timestamp, end_station_id long, duration_minutes long")
    got = sorted((r.station_id, r.hour.hour, r.taken, r.returned, r.balance) for r in trips.station_balance(df).collect())
    assert got == [(1, 10, 2, 1, -1), (2, 10, 1, 0, -1), (2, 11, 0, 1, 0)]
