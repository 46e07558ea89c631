"""Predict how late flights arrive from what is known when they take off.

The arrival delay is the departure delay plus what flights usually make up or
lose on the way: the mean over all past flights, corrected for the carrier,
the origin and the destination.  Corrections are means shrunk towards zero, so
rare carriers and airports stay close to the overall mean and unseen ones get it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.plans.common import read_table_file, start
from rivulet.plans.flights import typed_flights

FEATURES = ["airlines", "origin", "destination"]
# Flights without a correction that a carrier's or airport's own flights are weighed against.
PRIOR_FLIGHTS = 50


def split_by_date(flights: DataFrame, parts: int = 5) -> tuple[DataFrame, DataFrame]:
    """Flights of the earlier dates, and those of the last of ``parts`` equal parts of the dates (rounded up)."""
    dates = sorted(r.date for r in flights.select("date").distinct().collect() if r.date)
    recent = F.lit(dates[-len(dates) // parts] if dates else None).cast("date")
    return flights.where(F.col("date") < recent), flights.where(F.col("date") >= recent)


def learn(past: DataFrame, model: str) -> None:
    """Write the model to the folder ``model``: the overall mean, and a table of corrections per feature."""
    lost = F.col("arrival_delay") - F.col("departure_delay")
    # without a flight that has both delays, arrivals are taken to be as late as departures
    mean = F.coalesce(F.avg(lost), F.when(F.count("arrival_delay") > 0, 0.0))
    past.agg(mean.alias("minutes")).write.parquet(f"{model}/overall")
    for i, feature in enumerate(FEATURES):
        rest = F.col("arrival_delay") - F.col("predicted_delay")
        seen = predict(past, model, FEATURES[:i]).where(rest.isNotNull())
        (seen.groupBy(feature).agg((F.sum(rest) / (F.count(rest) + PRIOR_FLIGHTS)).alias("minutes"))
         .write.parquet(f"{model}/{feature}"))


def predict(flights: DataFrame, model: str, features: list[str] = FEATURES) -> DataFrame:
    """Add ``predicted_delay``; it is null without a departure delay, or if the model saw no arrival."""
    read = flights.sparkSession.read
    minutes = F.col("departure_delay") + F.lit(read.parquet(f"{model}/overall").first().minutes).cast("double")
    for feature in features:
        corrections = read.parquet(f"{model}/{feature}").withColumnRenamed("minutes", f"_{feature}")
        flights = flights.join(corrections, feature, "left")
        minutes = minutes + F.coalesce(f"_{feature}", F.lit(0.0))
    return flights.withColumn("predicted_delay", minutes).drop(*[f"_{f}" for f in features])


def mean_absolute_error(predicted: DataFrame) -> DataFrame:
    """One row: flights whose arrival delay is known, and the mean error of their predictions in minutes."""
    error = F.abs(F.col("arrival_delay") - F.col("predicted_delay"))
    return predicted.agg(F.count(error).alias("flights"), F.avg(error).alias("mean_absolute_error"))


def flight_delay_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from the earlier dates, store the model, predict the last fifth of the dates and store the error."""
    out, _ = start(spark, "flight_delay_model")
    columns = ["date", "airlines", "flight_number", "origin", "destination", "departure_delay", "arrival_delay"]
    past, recent = split_by_date(typed_flights(read_table_file(spark, data_dir, "flights")).select(*columns))
    learn(past, f"{out}/model")
    predicted = predict(recent.where(F.col("departure_delay").isNotNull()), f"{out}/model")
    mean_absolute_error(predicted).write.parquet(f"{out}/error")
    return predicted.select(*columns, "predicted_delay")
