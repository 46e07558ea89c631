"""Table and file sinks.

Tables are Parquet tables in the session catalog, created from a declared
schema when missing.  ``write_table`` binds columns by name to the table's
declared order, then

* ``truncate`` replaces every row (partitioning survives),
* ``append`` adds rows (no key: a rerun adds them again),
* ``replace_days`` replaces only the partitions present in the input.

A replacement is written beside the table's files, which the table then
points to.  If the write fails, the table keeps its old rows, and readers that
have begun finish on them.  Replaced files stay until they are cleaned up.

Row counts come from an ``Observation`` on the write itself, so they are the
rows written, not a second scan.
"""

from __future__ import annotations

import contextlib
import hashlib
import json
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rivulet.schemas import ddl
from rivulet.session import run_dir


_MODES = ("append", "truncate", "replace_days")


@dataclass
class LoadResult:
    table: str
    rows: int


def create_table(spark: SparkSession, name: str, schema: T.StructType, location: str | None = None,
                 partition_by: Sequence[str] = (), format: str = "parquet") -> str:
    """Create ``name`` from a declared schema if it does not exist."""
    parts = f" PARTITIONED BY ({', '.join(f'`{p}`' for p in partition_by)})" if partition_by else ""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl(schema)}) USING {format}{parts}{loc}")
    return name


def _fit(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` by name, in its order and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_table(
    df: DataFrame,
    name: str,
    schema: T.StructType,
    mode: str = "truncate",
    location: str | None = None,
    partition_by: Sequence[str] = (),
) -> LoadResult:
    """Create the table if missing, then write ``df`` into it; returns rows written."""
    spark = df.sparkSession
    if mode not in _MODES:
        raise ValueError(f"unknown write mode {mode!r}")
    known = spark.catalog.tableExists(name)
    create_table(spark, name, schema, location, partition_by)
    obs = Observation(f"rows_{abs(hash(name))}")
    data = _fit(df, schema)
    partition_by = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    if partition_by:
        # gathers each partition's rows in few files, a large partition's in several tasks
        data = data.hint("rebalance", *partition_by)
    data = data.observe(obs, F.count(F.lit(1)).alias("rows"))
    if mode == "append":
        data.write.insertInto(name, overwrite=False)
    else:
        folder = table_location(spark, name)
        if known:
            folder = f"{folder.rpartition('/')[0]}/{name.rpartition('.')[2].strip('`')}-{uuid.uuid4().hex[:12]}"
        data.write.mode("overwrite").partitionBy(*partition_by).parquet(folder)
        if partition_by:
            _point_partitions(spark, name, folder, partition_by, only=mode == "truncate")
        else:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(name)
    return LoadResult(name, int(obs.get["rows"]))


def _point_partitions(spark: SparkSession, name: str, folder: str, by: Sequence[str], only: bool) -> None:
    """Let the partitions found in ``folder`` lie there; with ``only``, drop all others."""
    def spec(values: Sequence[str | None]) -> str:
        texts = ("null" if v is None else "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'" for v in values)
        return "PARTITION (" + ", ".join(f"`{c}` = {t}" for c, t in zip(by, texts)) + ")"

    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    files = spark.read.schema(spark.table(name).schema).parquet(folder)
    # one row for each partition
    new = {spec(r[:-1]): r[-1] for r in files.select(
        *[F.col(c).cast("string") for c in by], F.regexp_extract(path, "^(.*)/[^/]*$", 1)).distinct().collect()}
    listed = spark.sql(f"SHOW PARTITIONS {name}").select(
        *[F.url_decode(F.regexp_extract("partition", f"(?:^|/){re.escape(c)}=([^/]*)", 1)).alias(c) for c in by]).collect()
    old = {spec([None if v == "__HIVE_DEFAULT_PARTITION__" else v for v in r]) for r in listed}
    for partition, place in new.items():
        if partition in old:
            spark.sql(f"ALTER TABLE {name} {partition} SET LOCATION '{place}'")
        else:
            spark.sql(f"ALTER TABLE {name} ADD {partition} LOCATION '{place}'")
    for partition in old - new.keys() if only else ():
        spark.sql(f"ALTER TABLE {name} DROP {partition}")


def table_location(spark: SparkSession, name: str) -> str:
    """Folder of a catalog table."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first().data_type


def write_files(df: DataFrame, path: str, format: str = "parquet", partition_by: Sequence[str] = (),
                **options: str) -> int:
    """Replace a folder of Parquet or CSV files (CSV with a header); returns rows written."""
    obs = Observation(f"files_{abs(hash(path))}")
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").format(format)
    if format == "csv":
        writer = writer.option("header", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.options(**options).save(path)
    return int(obs.get["rows"])


def write_lines(df: DataFrame, path: str, column: str = "line", compression: str | None = None) -> None:
    """Archive raw text lines unchanged, one per line, replacing the folder."""
    writer = df.select(F.col(column).alias("value")).write.mode("overwrite")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def load_files(spark: SparkSession, path: str, name: str, schema: T.StructType | None = None,
               location: str | None = None) -> LoadResult:
    """Load staged ``*.parquet`` files into a table, replacing its rows."""
    df = spark.read.parquet(path)
    return write_table(df, name, schema or df.schema, "truncate", location)


def fan_out(df: DataFrame, branches: Sequence[Callable[[DataFrame], object]]) -> list[object]:
    """Feed one input to several write branches; every branch sees every row.

    The input is written once as Parquet to the shared folder, so it is read
    and parsed once whatever executors are lost meanwhile.  Branches
    run in the order given; put the raw archive first so that a failing
    later branch still leaves it written.
    """
    path = run_dir(df.sparkSession, "staged")
    df.write.parquet(path)
    staged = df.sparkSession.read.schema(df.schema).parquet(path)
    return [branch(staged) for branch in branches]


def write_stream(df: DataFrame, name: str, checkpoint: str, schema: T.StructType | None = None,
                 location: str | None = None, partition_by: Sequence[str] = (),
                 available_now: bool = False, trigger_seconds: int | None = None) -> StreamingQuery:
    """Append a stream to a catalog table until stopped; resumes from ``checkpoint``.

    With ``schema`` the table is created if missing and the stream is fitted
    to it by name.  The file sink commits each micro-batch exactly once, so
    a restart neither loses nor repeats rows.
    """
    spark = df.sparkSession
    if schema is not None:
        create_table(spark, name, schema, location, partition_by)
        df = _fit(df, schema)
    writer = df.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_seconds:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.toTable(name)


# What makes the same plan over the same files give another result: the time and user of the run,
# rows that are not in files, and functions of the caller's (shown with the number -1).
_UNREPEATABLE = re.compile(r"\b(?:current_\w+|now|localtimestamp|localtime|user|session_user)\(|LogicalRDD|LocalRelation|JDBCRelation"
                           r"|DataSourceV2|\bUDF\(|\)#-1\b|Python|Pandas|MapInArrow")
_TABLE = re.compile(r"Relation (spark_catalog\.\S+?)\[")


@contextlib.contextmanager
def _unshortened(spark: SparkSession) -> Iterator[None]:
    """Plans are written with all of their columns."""
    key = "spark.sql.debug.maxToStringFields"
    before = spark.conf.get(key)
    spark.conf.set(key, str(2**31 - 1))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _repeatable_plan(df: DataFrame, views: Mapping[str, DataFrame]) -> str | None:
    """The analysed plan as text that is the same for equal plans only; None if it may give another result each time.

    In this form columns go by their places, so their names and the numbers
    that Spark gives them make no difference; literals stand as written.
    """
    with _unshortened(df.sparkSession):
        plan = df._jdf.queryExecution().analyzed()
        text = plan.canonicalized().toString()
        tables = set(_TABLE.findall(plan.toString()))
        known = {t for v in views.values() for t in _TABLE.findall(v._jdf.queryExecution().analyzed().toString())}
    # the files of other tables are not looked at
    return text if plan.deterministic() and tables <= known and not _UNREPEATABLE.search(text) else None


def _input_files(views: Mapping[str, DataFrame]) -> tuple[int, int] | None:
    """Digest of the files that ``views`` read (names, sizes, times) and their bytes; None if one does not read files.

    Found by a scan of the files' metadata alone, so no list of files reaches the driver.
    """
    digest = total = 0
    for name in sorted(views):
        try:
            files = views[name].select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
        except AnalysisException:
            return None
        row = files.distinct().agg(F.bit_xor(F.xxhash64(F.lit(name), *files.columns)), F.sum("file_size")).first()
        digest, total = digest ^ (row[0] or 0), total + (row[1] or 0)
    return digest, total


def materialize(spark: SparkSession, sql: str, views: Mapping[str, DataFrame], prefix: str = "result",
                location: str | None = None, reuse: bool = True) -> tuple[str, int]:
    """Run ``sql`` over ``views`` into a result table; returns ``(table name, input bytes)``.

    The table is named from a hash of the statement, of its plan with those of
    the views, and of the files the views read (names, sizes, modification
    times).  While those are unchanged a rerun finds the table and reuses it,
    reporting 0 input bytes.  A statement that also depends on the time, on
    chance, on other sources or on functions of the caller's is always run,
    under a fresh name.
    """
    for view, frame in views.items():
        frame.createOrReplaceTempView(view)
    df = spark.sql(sql)
    plan, files = _repeatable_plan(df, views), _input_files(views)
    if files is None or plan is None:
        name, total, reuse = f"{prefix}_{uuid.uuid4().hex[:16]}", files[1] if files else 0, False
    else:
        schemas = [[view, frame.schema.json()] for view, frame in sorted(views.items())]
        key = json.dumps([sql, df.schema.json(), schemas, plan, files[0]])
        name = f"{prefix}_{hashlib.sha256(key.encode()).hexdigest()[:32]}"
        total = files[1]
    if reuse and spark.catalog.tableExists(name):
        return name, 0
    writer = df.write.mode("overwrite").format("parquet")
    if location:
        writer = writer.option("path", f"{location.rstrip('/')}/{name}")
    writer.saveAsTable(name)
    return name, total
