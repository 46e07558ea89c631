"""Ride jobs against DuckDB statements of the same rules."""

import json

import pytest
from pyspark.sql import functions as F

from rivulet.plans import rides
from tests.oracle import assert_same, duck, rows_of

T = ["ride_point_lines"]

CASES = [
    (rides.ride_ingest_job, rides.RIDE_POINTS_SQL),
    (rides.ride_summary_job, rides.RIDE_SUMMARY_SQL),
    (rides.ride_points_per_day_job, rides.RIDE_POINTS_PER_DAY_SQL),
    (rides.ride_status_per_minute_job, rides.RIDE_STATUS_PER_MINUTE_SQL),
    (rides.ride_lines_to_json_job, rides.RIDE_LINES_TO_JSON_SQL),
    (rides.ride_fares_job, rides.RIDE_FARES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql, T)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql, T)


def test_quarantine(spark, sf001):
    q = rides.ride_quarantine_job(spark, sf001)
    assert_same(q, sf001, rides.RIDE_QUARANTINE_SQL, T, ["line_id", "file_name", "line"])
    assert q.where(F.col("error").isNull()).count() == 0


def test_last_point(spark, sf001):
    got = {r.ride_id: r for r in rides.ride_last_point_job(spark, sf001).collect()}
    _, pts = duck(sf001, rides.RIDE_POINTS_SQL, T)
    best = {}
    for p in pts:
        if p[0] is None or p[1] is None:
            continue
        if p[0] not in best or p[1] > best[p[0]][1]:
            best[p[0]] = p
    assert set(got) == set(best)
    for rid, p in best.items():
        assert got[rid].point_idx == p[1]


def test_daily_rides_within_error(spark, sf001):
    approx = {r[0]: r[1] for r in rows_of(rides.daily_rides_approx_job(spark, sf001))}
    _, exact = duck(sf001, rides.RIDE_DAILY_RIDES_SQL, T)
    assert len(approx) == len(exact)
    for day, n in exact:
        assert abs(approx[day] - n) <= 0.1 * n


# Made-up ride lines for the test: 8 and 10 fields, a quoted comma, blanks,
# a header, NaN and n/a values, and an offset near midnight.
LINES = [
    "r1,1,40.1,-73.9,2021-03-04T23:30:00-05:00,1.5,0.5,pickup,2",
    "r1,2,40.1,-73.9,2021-03-04T23:31:00-05:00,2.5,0.5,enroute",
    "r1,3,40.1,-73.9,2021-03-05T04:32:00Z,3.5,0.5,dropoff,2,extra",
    'r2,1,"40,1",-73.9,2021-03-05T04:32:00Z,3.5,0.5,dropoff,2',
    "",
    "ride_id,point_idx,latitude,longitude,timestamp,meter_reading,meter_increment,ride_status,passenger_count",
    "r3,1,,NaN,2021-03-05T04:32:00Z,3.5,0.5,dropoff,2",
    "r3,2,40.1,-73.9,2021-03-05T04:32:00Z,n/a,0.5,dropoff,2",
    "r3,3,,,2021-03-05T04:32:00Z,,,,",
]


def test_parsing_rules(spark):
    df = spark.createDataFrame([(i, "f", l) for i, l in enumerate(LINES)], "line_id bigint, file_name string, line string")
    parsed = {r.line_id: r for r in rides.parse_rides(df).collect()}
    assert [i for i in sorted(parsed) if parsed[i]._error is not None] == [3, 4, 5, 6, 7]
    assert str(parsed[0].event_date) == "2021-03-05"
    assert parsed[1].passenger_count is None and parsed[2].passenger_count == 2
    assert parsed[8].latitude is None and parsed[8].ride_status is None
    js = {r.line_id: r.json for r in rides.ride_lines_to_json(df).collect()}
    assert js[4] == '{"ride_id":""}'
    assert list(json.loads(js[1])) == ["ride_id", "point_idx", "latitude", "longitude", "timestamp",
                                       "meter_reading", "meter_increment", "ride_status"]
    assert json.loads(js[8])["ride_status"] == ""


def test_speed_outliers_by_hand(spark):
    # made-up points: one degree of latitude is 111.195 km
    points = [(1, "r,1,40.0,-73.0,2026-03-01T23:00:00Z"), (2, "r,2,41.0,-73.0,2026-03-02T00:00:00Z"),  # an hour, over midnight
              (3, "r,3,41.0,-73.0,2026-03-02T00:00:00Z"), (4, "r,4,41.1,-73.0,2026-03-02T00:00:00Z"),  # no time: still, moved
              (5, "r,4,41.1,-73.0,2026-03-02T00:00:00Z"), (6, "r,5,41.2,-73.0,2026-03-02T01:00:00Z"),  # repeated, slow
              (7, "s,1,40.0,-73.0,2026-03-01T23:00:00Z"), (8, "s,2,91.0,-73.0,2026-03-01T23:00:01Z")]  # impossible place
    df = spark.createDataFrame([(i, "f", f"{p},1.0,0.1,enroute,1") for i, p in points], "line_id long, file_name string, line string")
    got = sorted((r.line_id, round(r.distance_km, 2), r.seconds, r.speed_kmh and round(r.speed_kmh, 2))
                 for r in rides.ride_speed_outliers(df).collect())
    assert got == [(2, 111.19, 3600.0, 111.19), (4, 11.12, 0.0, None)]


def test_hotspots_equal_brute_force(spark, sf001):
    import collections

    cells = collections.defaultdict(set)
    for r in rides.pickups(spark.read.parquet(f"{sf001}/ride_point_lines.parquet")).collect():
        cells[r.lat_cell, r.lng_cell].add(r.ride_id)
    near = lambda c: [(c[0] + i, c[1] + j) for i in (-1, 0, 1) for j in (-1, 0, 1)]
    density = {c: sum(len(cells[n]) for n in near(c) if n in cells) for c in list(cells)}
    dense = {c for c in density if density[c] >= 1.5 * sum(density.values()) / len(density)}
    want = {}
    while dense:
        area, open_ = set(), [min(dense)]
        while open_:
            cell = open_.pop()
            if cell in dense:
                dense.remove(cell)
                area.add(cell)
                open_ += near(cell)
        want |= {c: (len(cells[c]), *min(area), sum(len(cells[x]) for x in area)) for c in area}
    got = {tuple(r)[:2]: tuple(r)[2:] for r in rides.pickup_hotspots_job(spark, sf001).collect()}
    assert got == want and any(r[0] < r[3] for r in want.values())
