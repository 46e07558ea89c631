"""The delay model: better than a plain guess, blind to what happens after take-off, defined for unseen values."""

from pyspark.sql import functions as F

from rivulet.plans import flight_delays
from rivulet.plans.flights import typed_flights

COLUMNS = "date date, airlines int, origin string, destination string, departure_delay double, arrival_delay double"


def test_close_to_or_better_than_a_plain_guess(spark, sf001, tmp_path):
    past, recent = flight_delays.split_by_date(typed_flights(spark.read.parquet(f"{sf001}/flights.parquet")))
    assert past.agg(F.max("date")).first()[0] < recent.agg(F.min("date")).first()[0]
    flight_delays.learn(past, str(tmp_path / "model"))
    error = flight_delays.mean_absolute_error(flight_delays.predict(recent, str(tmp_path / "model"))).first()
    mean = past.agg(F.avg(F.col("arrival_delay") - F.col("departure_delay"))).first()[0]
    plain = recent.agg(F.avg(F.abs(F.col("arrival_delay") - F.col("departure_delay") - mean))).first()[0]
    assert error.flights > 0 and error.mean_absolute_error <= 1.05 * plain


def test_dates_are_split_in_fifths(spark):
    days = spark.range(11).selectExpr("date_add(DATE'2026-03-01', CAST(id AS INT)) AS date", "id")
    past, recent = flight_delays.split_by_date(days)
    assert (past.count(), recent.count(), recent.agg(F.min("id")).first()[0]) == (8, 3, 8)


def test_unseen_and_missing_values(spark, tmp_path):
    # made-up flights: 10 minutes made up on the way, always
    past = spark.createDataFrame([(None, 1, "AAA", "BBB", 20.0, 10.0), (None, 1, "AAA", "CCC", 5.0, -5.0)], COLUMNS)
    flight_delays.learn(past, str(tmp_path / "model"))
    new = spark.createDataFrame([(None, None, "ZZZ", None, 30.0, None), (None, 1, "AAA", "BBB", 12.0, 999.0)], COLUMNS)
    got = flight_delays.predict(new, str(tmp_path / "model"))
    assert sorted(r.predicted_delay for r in got.collect()) == [2.0, 20.0]


def test_without_past_arrivals_there_is_no_prediction(spark, tmp_path):
    flights = spark.createDataFrame([(None, 1, "AAA", "BBB", 20.0, None)], COLUMNS)
    flight_delays.learn(flights, str(tmp_path / "model"))
    assert flight_delays.predict(flights, str(tmp_path / "model")).first().predicted_delay is None
