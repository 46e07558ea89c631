"""Write modes, fan-out, day partitions and result reuse."""

import os

import pytest
from pyspark.sql import functions as F

from rivulet.functions.time import parse_iso_time
from rivulet.plans import logs, trips
from rivulet.schemas import struct
from rivulet.sources.readers import read_table
from rivulet.sinks.tables import fan_out, materialize, write_files, write_table
from pyspark.sql import types as T

SCHEMA = struct(("k", T.StringType()), ("v", T.LongType()), ("d", T.DateType()))


def _rows(spark, n=3):
    return spark.createDataFrame([(f"k{i}", i, None) for i in range(n)], "k string, v bigint, d date")


def test_truncate_and_append(spark, tmp_path):
    df = _rows(spark)
    for _ in range(2):
        res = write_table(df, "t_truncate", SCHEMA, "truncate", str(tmp_path / "a"))
    assert res.rows == 3 and spark.table("t_truncate").count() == 3
    for _ in range(2):
        res = write_table(df, "t_append", SCHEMA, "append", str(tmp_path / "b"))
    assert res.rows == 3 and spark.table("t_append").count() == 6


def test_columns_bind_by_name(spark, tmp_path):
    df = _rows(spark).select("v", "d", "k")
    write_table(df, "t_by_name", SCHEMA, "truncate", str(tmp_path / "c"))
    assert sorted(r.k for r in spark.table("t_by_name").collect()) == ["k0", "k1", "k2"]


def test_replace_days_keeps_other_days(spark, tmp_path):
    def day(text):
        return F.to_date(F.lit(text))

    first = _rows(spark, 4).withColumn("d", F.when(F.col("v") < 2, day("2026-03-01")).otherwise(day("2026-03-02")))
    write_table(first, "t_days", SCHEMA, "replace_days", str(tmp_path / "d"), ["d"])
    second = _rows(spark, 1).withColumn("d", day("2026-03-02"))
    write_table(second, "t_days", SCHEMA, "replace_days", str(tmp_path / "d"), ["d"])
    got = sorted((str(r.d), r.v) for r in spark.table("t_days").collect())
    assert got == [("2026-03-01", 0), ("2026-03-01", 1), ("2026-03-02", 0)]
    # truncate on a partitioned table keeps its partitioning
    write_table(second, "t_days", SCHEMA, "truncate")
    assert spark.table("t_days").count() == 1
    assert os.path.isdir(tmp_path / "d" / "d=2026-03-02")


def test_log_load_by_day_replaces_only_the_days_present(spark, sf001, tmp_path):
    lines = spark.read.parquet(f"{sf001}/web_log_lines.parquet")
    everything = logs.load_logs_by_day(lines, "t_logs_by_day", str(tmp_path / "days"))
    before = {r.event_date: r[1] for r in spark.table("t_logs_by_day").groupBy("event_date").count().collect()}
    assert sum(before.values()) == everything.rows == logs.log_load_by_day_job(spark, sf001).count()

    arrival_day = F.to_date(F.substring("file_name", 6, 10), "yyyy/MM/dd")
    first_week = lines.where(arrival_day < F.lit("2026-03-08").cast("date"))
    again = logs.load_logs_by_day(first_week, "t_logs_by_day")
    present = {r.event_date: r[1] for r in logs.access_records(first_week)
               .groupBy(F.to_date(parse_iso_time("timestamp")).alias("event_date")).count().collect()}
    after = {r.event_date: r[1] for r in spark.table("t_logs_by_day").groupBy("event_date").count().collect()}
    # days in the input now hold exactly its rows; every other day keeps its rows
    assert 0 < again.rows < everything.rows
    assert after == {**before, **present}

    full = logs.load_logs_by_day(lines, "t_logs_by_day")
    assert spark.table("t_logs_by_day").count() == full.rows == everything.rows


def test_branch_archive_holds_every_line(spark, sf001, tmp_path):
    lines = spark.read.parquet(f"{sf001}/web_log_lines.parquet")
    logs.branch_logs(lines, str(tmp_path / "arch"), "t_small", str(tmp_path / "small"))
    assert spark.read.text(str(tmp_path / "arch")).count() == lines.count()
    n = spark.table("t_small").count()
    logs.branch_logs(lines, str(tmp_path / "arch"), "t_small", str(tmp_path / "small"))
    assert spark.table("t_small").count() == 2 * n
    assert spark.table("t_small").where("num_bytes >= 120 or num_bytes is null").count() == 0


def test_fan_out_every_branch_sees_every_row(spark):
    df = _rows(spark, 5)
    assert fan_out(df, [lambda d: d.count(), lambda d: d.agg(F.sum("v")).first()[0]]) == [5, 10]


def test_write_files_reports_rows(spark, tmp_path):
    assert write_files(_rows(spark, 7), str(tmp_path / "f"), "csv") == 7


def test_result_reuse_and_invalidation(spark, tmp_path):
    src = str(tmp_path / "trips")
    spark.range(50).selectExpr("id AS trip_id", "id % 5 AS start_station_id").write.parquet(src)
    df = spark.read.parquet(src)
    sql = "SELECT start_station_id, COUNT(*) AS n FROM bike_trips GROUP BY start_station_id"
    n1, b1 = materialize(spark, sql, {"bike_trips": df}, "reuse_test", str(tmp_path / "results"))
    n2, b2 = materialize(spark, sql, {"bike_trips": df}, "reuse_test", str(tmp_path / "results"))
    assert n1 == n2 and b1 > 0 and b2 == 0
    spark.range(10).selectExpr("id AS trip_id", "id % 5 AS start_station_id").write.mode("append").parquet(src)
    df = spark.read.parquet(src)
    n3, b3 = materialize(spark, sql, {"bike_trips": df}, "reuse_test", str(tmp_path / "results"))
    assert n3 != n1 and b3 > b1
    assert spark.table(n3).agg(F.sum("n")).first()[0] == 60
    # the same statement and files behind a filtered view are another result
    n4, _ = materialize(spark, sql, {"bike_trips": df.where("trip_id < 5")}, "reuse_test", str(tmp_path / "results"))
    assert n4 != n3 and spark.table(n4).agg(F.sum("n")).first()[0] == 10
    n5, b5 = materialize(spark, sql + " HAVING current_date() IS NOT NULL", {"bike_trips": df}, "reuse_test",
                         str(tmp_path / "results"))
    n6, b6 = materialize(spark, sql + " HAVING current_date() IS NOT NULL", {"bike_trips": df}, "reuse_test",
                         str(tmp_path / "results"))
    assert n5 != n6 and b5 == b6 > 0


def test_reuse_tells_statements_apart(spark, tmp_path):
    columns = [f"'{i}' AS c{i}" for i in range(60)]
    src = str(tmp_path / "rooms")
    spark.range(20).selectExpr("concat('room #', id) AS name", "id % 3 AS brand", "id AS current_price", *columns).write.parquet(src)
    rooms = spark.read.parquet(src)

    def run(sql, view=rooms):
        name, read = materialize(spark, sql, {"rooms": view}, "apart", str(tmp_path / "results"))
        return [tuple(r) for r in spark.table(name).collect()], read

    for room in ("room #12", "room #13"):
        assert run(f"SELECT name FROM rooms WHERE name = '{room}'")[0] == [(room,)]
        assert run("SELECT count(*) AS n, max(name) AS name FROM rooms", rooms.where(F.col("name") == room))[0] == [(1, room)]
    wide = ", ".join(f"c{i}" for i in range(59))
    assert run(f"SELECT {wide}, c58 AS last FROM rooms LIMIT 1")[0][0][-1] == "58"
    assert run(f"SELECT {wide}, c59 AS last FROM rooms LIMIT 1")[0][0][-1] == "59"
    # words in names do not keep a result from being reused
    priced = "SELECT brand, sum(current_price) AS current_price FROM rooms GROUP BY brand"
    assert run(priced)[1] > 0 and run(priced)[1] == 0
    # chance, a caller's function and a table that is no view do
    spark.udf.register("callers_own", lambda x: x, "string")
    spark.sql("CREATE TABLE IF NOT EXISTS other_rooms AS SELECT 1 AS x")
    for sql in ("SELECT rand() AS r FROM rooms", "SELECT callers_own(name) AS n FROM rooms",
                "SELECT name FROM rooms JOIN other_rooms ON brand = x"):
        assert run(sql)[1] > 0 and run(sql)[1] > 0


def test_truncate_clears_all_partitions_in_a_dynamic_session(spark, tmp_path):
    schema = T.StructType([T.StructField("v", T.LongType()), T.StructField("day", T.StringType())])
    rows = lambda *r: spark.createDataFrame(r, schema)
    write = lambda df, mode: write_table(df, "t_modes", schema, mode, str(tmp_path / "modes"), ["day"])
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        write(rows((1, "a"), (2, "b")), "truncate")
        write(rows((3, "c")), "truncate")
        assert [tuple(r) for r in spark.table("t_modes").collect()] == [(3, "c")]
        write(rows((4, "d")), "append")
        write(rows((5, "c")), "replace_days")
        assert sorted(tuple(r) for r in spark.table("t_modes").collect()) == [(4, "d"), (5, "c")]
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


@pytest.mark.parametrize("by", [[], ["day"]])
@pytest.mark.parametrize("place", [True, False])
def test_failed_load_keeps_the_old_rows(spark, tmp_path, by, place):
    schema = T.StructType([T.StructField("v", T.LongType()), T.StructField("day", T.DateType())])
    name = f"t_kept_{len(by)}_{place}"
    write = lambda df, mode: write_table(df, name, schema, mode, str(tmp_path / "kept") if place else None, by)
    rows = lambda *r: spark.sql(" UNION ALL ".join(f"SELECT {v}L AS v, {d} AS day" for v, d in r))
    shown = lambda: sorted((r.v, str(r.day)) for r in spark.table(name).collect())
    write(rows((1, "DATE'2026-03-01'"), (2, "NULL")), "truncate")
    broken = spark.range(0, 1000, 1, 8).selectExpr("IF(id = 990, raise_error('made to fail'), id) AS v", "DATE'2026-03-01' AS day")
    for mode in ("truncate", "replace_days"):
        with pytest.raises(Exception, match="made to fail"):
            write(broken, mode)
        assert shown() == [(1, "2026-03-01"), (2, "None")]
    assert write(rows((3, "NULL"), (4, "DATE'2026-03-02'")), "replace_days").rows == 2
    assert shown() == ([(1, "2026-03-01")] if by else []) + [(3, "None"), (4, "2026-03-02")]
    write(rows((5, "DATE'2026-03-02'")), "append")
    assert (5, "2026-03-02") in shown() and (4, "2026-03-02") in shown()
    write(rows((6, "DATE'2026-03-05'")), "truncate")
    write(spark.table(name), "truncate")  # a table may be replaced by what is read from it
    assert shown() == [(6, "2026-03-05")]
    write(rows((7, "NULL")).where("false"), "truncate")
    assert shown() == []


def test_read_table_by_format(spark, tmp_path):
    from pyspark.sql.datasource import DataSource, DataSourceReader

    class Warehouse(DataSource):
        """A made-up connector whose tables have one row: the table's name."""

        @classmethod
        def name(cls):
            return "made_up_warehouse"

        def schema(self):
            return "name string"

        def reader(self, schema):
            table = self.options["table"]

            class Reader(DataSourceReader):
                def read(self, partition):
                    yield (table,)

            return Reader()

    spark.dataSource.register(Warehouse)
    assert read_table(spark, "rides.2026", "made_up_warehouse").collect()[0][0] == "rides.2026"
    spark.range(3).write.mode("overwrite").saveAsTable("t_read_by_name")
    assert read_table(spark, "t_read_by_name").count() == 3


def test_trip_samples(spark, sf001):
    trips_df = spark.read.parquet(f"{sf001}/bike_trips.parquet")
    s = trips.trip_sample_job(spark, sf001)
    assert s.count() == 100 and s.select("trip_id").distinct().count() == 100
    assert s.exceptAll(trips_df).count() == 0
    o = trips.trip_sample_ordered_job(spark, sf001)
    smallest = [r.trip_id for r in trips_df.orderBy("trip_id").limit(100).collect()]
    assert sorted(r.trip_id for r in o.collect()) == smallest
    r = trips.query_result_reuse_job(spark, sf001).first()
    assert r.result_table.startswith("station_trips_")


def test_shards_with_disagreeing_headers_fail(spark, tmp_path):
    from rivulet.sources.readers import read_csv

    (tmp_path / "s").mkdir()
    (tmp_path / "s" / "attrs_1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "s" / "attrs_2.csv").write_text("b,a\n3,4\n")
    with pytest.raises(Exception):
        read_csv(spark, str(tmp_path / "s" / "attrs_*.csv")).collect()
    (tmp_path / "s" / "attrs_2.csv").write_text("a,b\n3,4\n")
    assert sorted(tuple(r) for r in read_csv(spark, str(tmp_path / "s" / "attrs_*.csv")).collect()) == [
        ("1", "2"), ("3", "4")]


def test_station_trip_stats(spark, sf001):
    from tests.oracle import assert_same

    assert_same(trips.station_trip_stats_job(spark, sf001), sf001, trips.STATION_TRIPS_SQL, ["bike_trips"])


def test_load_from_text_files(spark, tmp_path):
    from rivulet.plans.common import lines_from_text

    # made-up log files: one good line, one truncated line, one empty line
    folder = tmp_path / "logs"
    folder.mkdir()
    (folder / "access-01.jsonl").write_text('{"ip": "1", "user_id": "u", "num_bytes": 5}\n{"ip": "2", "user\n')
    (folder / "access-02.jsonl").write_text('\n')
    lines = lines_from_text(spark, str(folder))
    res = logs.load_logs(lines, "t_text_logs", str(tmp_path / "table"), str(tmp_path / "quarantine"))
    assert res.rows == 1 and spark.table("t_text_logs").first().num_bytes == 5
    rejected = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    assert len(rejected) == 2 and all(r.file_name.endswith(".jsonl") and r.error for r in rejected)
