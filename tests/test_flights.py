"""Flight jobs against DuckDB statements of the same rules."""

import pytest

from rivulet.plans import flights
from rivulet.schemas import FLIGHTS_DECLARED
from tests.oracle import assert_same, duck, rows_of

T = ["flights", "airlines"]

CASES = [
    (flights.flights_with_airline_job, flights.FLIGHTS_WITH_AIRLINE_SQL),
    (flights.route_delay_stats_job, flights.ROUTE_DELAY_STATS_SQL),
    (flights.airline_delay_summary_job, flights.AIRLINE_DELAY_SUMMARY_SQL),
    (flights.daily_carrier_flights_job, flights.DAILY_CARRIER_FLIGHTS_SQL),
    (flights.carrier_on_time_share_job, flights.CARRIER_ON_TIME_SHARE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql, T)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql, T)


def _render(spark, data_dir, name, out):
    (spark.read.parquet(f"{data_dir}/{name}.parquet").write.mode("overwrite").option("header", "true")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(out))
    return out


def test_csv_load_inferred_and_declared(spark, sf001, tmp_path):
    src = {n: _render(spark, sf001, n, str(tmp_path / "csv" / n)) for n in ("flights", "airlines")}
    tables = {"flights": "test_flights_inferred", "airlines": "test_airlines_inferred"}
    locs = {k: str(tmp_path / "tables" / k) for k in tables}
    res = flights.load_csv_tables(spark, src, str(tmp_path / "staging"), tables, locs)
    n = spark.read.parquet(f"{sf001}/flights.parquet").count()
    assert res["flights"].rows == n and res["airlines"].rows == 24
    assert_same(spark.table(tables["flights"]), sf001, flights.FLIGHTS_INFERRED_SQL, T)
    # a rerun replaces the rows
    res = flights.load_csv_tables(spark, src, str(tmp_path / "staging"), tables, locs)
    assert spark.table(tables["flights"]).count() == n

    declared = flights.load_csv_tables(
        spark, {"flights": src["flights"]}, str(tmp_path / "staging2"), {"flights": "test_flights_declared"},
        {"flights": str(tmp_path / "tables" / "declared")}, infer=False, schemas={"flights": FLIGHTS_DECLARED})
    assert declared["flights"].rows == n
    assert_same(spark.table("test_flights_declared"), sf001, flights.FLIGHTS_DECLARED_SQL, T)


def test_top_delayed_flights(spark, sf001):
    got = rows_of(flights.top_delayed_flights_job(spark, sf001))
    _, typed = duck(sf001, flights.FLIGHTS_INFERRED_SQL, T)
    delays = sorted((r[8] for r in typed), key=lambda d: -d if d is not None else float("inf"))
    cutoff = delays[19]
    assert len(got) <= 20 and all(r[5] >= cutoff for r in got)
    joined = {r for r in rows_of(flights.flights_with_airline_job(spark, sf001))}
    assert all(any(j[0] == g[0] and j[1] == g[1] and j[2] == g[2] and j[8] == g[6] for j in joined) for g in got)


def test_origin_delay_ranking(spark, sf001):
    got = flights.origin_delay_ranking_job(spark, sf001)
    assert_same(got, sf001, flights.ORIGIN_DELAY_RANKING_SQL, T,
                ["origin", "date", "airlines", "flight_number", "departure_delay", "min_delay", "max_delay",
                 "avg_delay"])
    import collections
    _, exp = duck(sf001, flights.ORIGIN_DELAY_RANKING_SQL, T)
    ranks = collections.defaultdict(list)
    for r in exp:
        ranks[(r[0], r[4])].append(r[5])
    got_ranks = collections.defaultdict(list)
    for r in got.collect():
        got_ranks[(r.origin, r.departure_delay)].append(r.delay_rank)
    assert {k: sorted(v) for k, v in got_ranks.items()} == {k: sorted(v) for k, v in ranks.items()}


def test_clock_times_inferred_and_declared(spark, tmp_path):
    # made-up flight rows: a zero-padded clock time, a cancelled flight, a negative delay
    src = tmp_path / "flights.csv"
    src.write_text(
        "date,airlines,flight_number,origin,destination,departure,departure_delay,arrival,arrival_delay,"
        "air_time,distance\n"
        "2026-03-01,19805,1,JFK,LAX,0705,-6.00,1042,-3.00,300.00,2475.00\n"
        "2026-03-01,19805,2,JFK,SFO,,,,,,2586.00\n"
    )
    res = flights.load_csv_tables(spark, {"flights": str(src)}, str(tmp_path / "stage"), {"flights": "t_clock_inferred"},
                                  {"flights": str(tmp_path / "t1")})
    assert res["flights"].rows == 2
    rows = {r.flight_number: r for r in spark.table("t_clock_inferred").collect()}
    assert rows[1].departure == 705 and rows[1].departure_delay == -6.0 and rows[2].departure is None
    flights.load_csv_tables(spark, {"flights": str(src)}, str(tmp_path / "stage2"), {"flights": "t_clock_declared"},
                            {"flights": str(tmp_path / "t2")}, infer=False, schemas={"flights": FLIGHTS_DECLARED})
    rows = {r.flight_number: r for r in spark.table("t_clock_declared").collect()}
    assert rows["1"].departure == "0705" and rows["2"].arrival is None
