r"""Run one job, e.g. with spark-submit:

    spark-submit --py-files rivulet.zip rivulet/__main__.py user_traffic /data/tables
    python -m rivulet user_traffic /data/tables --show 20
    python -m rivulet load_log_files /data/logs --table web.access_log
    python -m rivulet load_ride_files /data/rides --table taxi.points
    python -m rivulet flag_messages kafka --option kafka.bootstrap.servers=broker:9092 \
        --option subscribe=messages --table chat.flagged --checkpoint /data/checkpoints/flagged

The last three load raw inputs into the table named by ``--table``.  Every
other job runs over a folder of Parquet tables: it is a ``*_job`` function of
``rivulet.plans`` or ``rivulet.streaming`` without the suffix.  The result's
row count is printed, and with ``--show`` its first rows.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import DataFrame, SparkSession

from rivulet.plans import logs, rides
from rivulet.plans.common import lines_from_text
from rivulet.session import CLUSTER_SETTINGS, run_dir
from rivulet.sources.readers import read_messages
from rivulet.streaming import messages
from rivulet.streaming.common import run_to_end

MODULES = [
    "rivulet.plans.logs", "rivulet.plans.messages", "rivulet.plans.rides", "rivulet.plans.flights",
    "rivulet.plans.flight_delays", "rivulet.plans.flight_network",
    "rivulet.plans.log_patterns", "rivulet.plans.player_names", "rivulet.plans.products", "rivulet.plans.players", "rivulet.plans.trips",
    "rivulet.streaming.logs", "rivulet.streaming.messages", "rivulet.streaming.rides",
]


def jobs() -> dict:
    found = {}
    for name in MODULES:
        module = importlib.import_module(name)
        for attr in dir(module):
            if attr.endswith("_job") and callable(getattr(module, attr)):
                found.setdefault(attr[: -len("_job")], getattr(module, attr))
    return found


def load_log_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Replace the table by the access-log files below a folder."""
    logs.load_log_files(spark, args.source, args.table, args.quarantine)
    return spark.table(args.table)


def load_ride_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Append the ride-point files below a folder to the table."""
    rides.ingest_rides(lines_from_text(spark, args.source), args.table, quarantine=args.quarantine)
    return spark.table(args.table)


def flag_messages(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Append the flagged messages of a subscription that have arrived since the last run with this checkpoint."""
    if not args.checkpoint:
        raise SystemExit("flag_messages needs --checkpoint, a folder kept between runs")
    payloads = read_messages(spark, args.source, None if args.source == "kafka" else messages.PAYLOADS,
                             **dict(o.split("=", 1) for o in args.option))
    run_to_end(*messages.flag_message_stream(payloads, args.table, None, args.checkpoint, f"{args.checkpoint}/rejected"))
    return spark.table(args.table)


LOADS = {"load_log_files": load_log_files, "load_ride_files": load_ride_files, "flag_messages": flag_messages}


def main(argv: list[str] | None = None) -> None:
    known = jobs()
    parser = argparse.ArgumentParser(prog="rivulet", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted([*known, *LOADS]))
    parser.add_argument("source", help="folder of input tables (<name>.parquet) or text files, or a message source such as kafka")
    parser.add_argument("--table", help="table that raw inputs are loaded into")
    parser.add_argument("--quarantine", help="folder for rejected lines; a new one in the shared folder by default")
    parser.add_argument("--checkpoint", help="folder in which a message load remembers what it has taken")
    parser.add_argument("--option", action="append", default=[], metavar="NAME=VALUE", help="option of the message source")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)
    if args.job in LOADS and not args.table:
        parser.error(f"{args.job} needs --table")
    # a session that is already there keeps its settings
    spark = SparkSession.getActiveSession() or (
        SparkSession.builder.appName(f"rivulet-{args.job}").config(map=CLUSTER_SETTINGS).getOrCreate())
    args.quarantine = args.quarantine or f"{run_dir(spark, args.job)}/quarantine"
    result = LOADS[args.job](spark, args) if args.job in LOADS else known[args.job](spark, args.source)
    print(f"{args.job}: {result.count()} rows")
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
