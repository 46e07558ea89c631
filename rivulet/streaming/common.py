"""Stream plumbing shared by the streaming jobs."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rivulet.sinks.tables import create_table, table_location, write_stream
from rivulet.sources.readers import stream_parquet

# Micro-batches of a running result that are read one by one before they are merged.
MERGE_AFTER = 100


def stream_table_files(spark: SparkSession, data_dir: str, name: str, schema: T.StructType,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of table ``name`` in ``data_dir`` (``name*.parquet``) as a stream."""
    return stream_parquet(spark, f"{data_dir.rstrip('/')}/{name}*.parquet", schema, max_files_per_trigger)


def append_stream(df: DataFrame, table: str, schema: T.StructType, checkpoint: str, location: str | None,
                  partition_by: Sequence[str] = (), available_now: bool = True) -> StreamingQuery:
    """Append a stream to a Parquet table (created if missing) through the file sink."""
    return write_stream(df, table, checkpoint, schema, location, partition_by, available_now=available_now)


def append_files(df: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append a stream to a Parquet folder (e.g. a quarantine) through the file sink."""
    writer = df.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(path)


class BatchTable:
    """Rows that a stream writes by micro-batch, and the view that shows its current result.

    Every micro-batch is a partition of the table ``<view>_batches``; ``view``
    is ``select`` over ``{table}``, its current rows.  With ``merge``, which
    gives fewer rows of the same meaning, the partitions of past micro-batches
    become one as soon as there are ``merge_after`` of them, so that a read
    never goes over more.  The view then turns to the merged rows in one step.
    Readers that have begun finish on the old partitions, which stay.
    """

    def __init__(self, spark: SparkSession, view: str, schema: T.StructType, location: str, select: str,
                 merge: Callable[[DataFrame], DataFrame] | None = None, merge_after: int = MERGE_AFTER):
        self.view, self.table, self.schema, self.select = view, f"{view}_batches", schema, select
        self.merge, self.merge_after = merge, merge_after
        create_table(spark, self.table, T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())]), location, ["batch_id"])
        spark.sql(f"CREATE VIEW IF NOT EXISTS {view} AS {self._statement(-1)}")

    @staticmethod
    def _current(merged: int) -> str:
        """Condition for the current rows when the micro-batches up to ``merged`` lie merged in partition -merged - 1."""
        return f"batch_id > {merged} OR batch_id = {-merged - 1}"

    def _statement(self, merged: int) -> str:
        return self.select.format(table=f"(SELECT * FROM {self.table} WHERE {self._current(merged)})")

    def _merged(self, spark: SparkSession) -> int:
        """The last micro-batch that the view reads from merged rows, by its own statement; -1 if none."""
        text = spark.sql(f"DESCRIBE TABLE EXTENDED {self.view}").where("col_name = 'View Text'").first().data_type
        found = re.search(r"WHERE batch_id > (\d+) OR", text)
        return int(found[1]) if found else -1

    def _add(self, rows: DataFrame, partition: int) -> None:
        spark = rows.sparkSession
        rows.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(
            f"{table_location(spark, self.table)}/batch_id={partition}")
        spark.sql(f"ALTER TABLE {self.table} ADD IF NOT EXISTS PARTITION (batch_id = {partition})")
        spark.catalog.refreshTable(self.table)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write a micro-batch as its own partition; a retry replaces it, so nothing is added twice.

        Micro-batches before it are complete, so it is they that are merged.
        """
        if self.merge and batch_id >= self.merge_after:
            spark, last = rows.sparkSession, batch_id - 1
            merged = self._merged(spark)
            if last - merged >= self.merge_after:
                past = spark.table(self.table).where(self._current(merged)).where(F.col("batch_id") <= last)
                self._add(self.merge(past), -last - 1)
                spark.sql(f"ALTER VIEW {self.view} AS {self._statement(last)}")
        self._add(rows, batch_id)


def run_batches(df: DataFrame, mode: str, checkpoint: str, write: Callable[[DataFrame, int], None],
                available_now: bool) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_result_stream(agg: DataFrame, keys: Sequence[str], view: str, schema: T.StructType, checkpoint: str,
                          location: str, available_now: bool = True, merge_after: int = MERGE_AFTER) -> StreamingQuery:
    """Keep ``view`` equal to a running aggregate's current result.

    Each micro-batch appends the rows it changed; the view shows the latest
    row of every key.  Readers never see a half-written result.
    """
    def latest(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(F.max_by(F.struct(*schema.fieldNames()), "batch_id").alias("latest")).select("latest.*")

    columns = ", ".join(f"`{c}`" for c in schema.fieldNames())
    batches = BatchTable(agg.sparkSession, view, schema, location, (
        f"SELECT latest.* FROM (SELECT max_by(struct({columns}), batch_id) AS latest FROM {{table}} "
        f"GROUP BY {', '.join(f'`{k}`' for k in keys)})"), latest, merge_after)
    return run_batches(agg, "update", checkpoint, batches.write, available_now)


def added_counts_stream(new: DataFrame, count: Callable[[DataFrame], DataFrame], view: str, schema: T.StructType,
                        checkpoint: str, location: str, select: str, available_now: bool = True,
                        merge_after: int = MERGE_AFTER) -> StreamingQuery:
    """Keep ``view`` current by adding up what ``count`` gives for the new rows of each micro-batch.

    ``new`` holds every row that counts exactly once, for example after
    ``dropDuplicates``; ``select`` sums the counts of the table ``{table}``,
    the last column of ``schema``.
    """
    *keys, counts = schema.fieldNames()
    batches = BatchTable(new.sparkSession, view, schema, location, select,
                         lambda rows: rows.groupBy(*keys).agg(F.sum(counts).alias(counts)), merge_after)
    return run_batches(new, "append", checkpoint, lambda rows, i: batches.write(count(rows), i), available_now)


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait for available-now queries to finish; re-raise a failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
