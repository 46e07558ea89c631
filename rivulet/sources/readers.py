"""Readers.  Every reader returns a lazy DataFrame; filters and projections
applied later reach the scan (Parquet pushdown, column pruning)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_lines(spark: SparkSession, path: str | list[str], stream: bool = False,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Text files, one ``value`` row per line (a stream of new files when ``stream``)."""
    if stream:
        return stream_lines(spark, path, max_files_per_trigger)
    return spark.read.text(path)


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    sep: str = ",",
    infer: bool = False,
    schema: T.StructType | None = None,
    strict_header: bool = True,
) -> DataFrame:
    """Delimited text with a header.

    By default every column is text.  ``infer`` runs Spark's type inference
    (an extra pass over the data); ``schema`` declares types instead, and a
    value that does not fit is an error rather than a null.  Columns are
    bound by header name, so shards whose headers disagree fail instead of
    mixing columns.  A glob such as ``dir/name*.csv`` reads all shards as one
    table.
    """
    reader = spark.read.option("header", "true").option("sep", sep)
    if strict_header:
        reader = reader.option("enforceSchema", "false")
    if schema is not None:
        reader = reader.schema(schema).option("mode", "FAILFAST")
    elif infer:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def read_parquet(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Parquet files."""
    return spark.read.parquet(*([path] if isinstance(path, str) else path))


def read_table(spark: SparkSession, name: str, format: str | None = None, **options: str) -> DataFrame:
    """A catalog table by name, or a named table of an external connector."""
    if format is None:
        return spark.table(name)
    return spark.read.format(format).option("table", name).options(**options).load()


def stream_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New text files under ``path`` as a stream of ``value`` lines.

    Each file is taken once; the source records which files it has taken in
    the query's checkpoint.
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def stream_parquet(spark: SparkSession, path: str, schema: T.StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files under ``path`` as a stream."""
    reader = spark.readStream.format("parquet").schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def read_messages(spark: SparkSession, format: str = "kafka", schema: T.StructType | None = None,
                  **options: str) -> DataFrame:
    """An unbounded subscription of byte messages with a ``payload: binary`` column.

    Any streaming source works: ``kafka`` (with ``subscribe`` and
    ``kafka.bootstrap.servers`` options) when deployed, whose ``value``
    becomes ``payload`` and broker ``timestamp`` becomes ``publish_time``;
    or a folder of Parquet message files (``format="parquet"``,
    ``path=...`` and a ``schema``) locally.
    """
    reader = spark.readStream.format(format).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load()
    if "payload" not in df.columns and "value" in df.columns:
        df = df.withColumnRenamed("value", "payload")
        if "timestamp" in df.columns and "publish_time" not in df.columns:
            df = df.withColumnRenamed("timestamp", "publish_time")
    return df
