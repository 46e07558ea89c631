"""Helpers shared by the training-data operators: tables, storage, word splitting."""

from __future__ import annotations

import os
import sys
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import run_dir, table_path, use_utc

# Maps each byte to itself, A-Z to a-z.
LOWER = bytes(range(256)).lower()


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` from a folder of Parquet tables."""
    use_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, job: str, step: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    What follows reads the files, so a lost executor never repeats the steps
    before, and row order inside a file is fixed from here on.  Spark holds
    thousands of a file's rows at a time; ``rows_per_file`` bounds that where
    single rows take megabytes (0: no bound).
    """
    path = f"{run_dir(df.sparkSession, job)}/{step}"
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_text(name: str = "doc_id") -> Column:
    """A numeric id as text, for functions over pandas: that turns numbers beside a null into inexact ones."""
    return F.col(name).cast("string").alias(name)


def with_long_id(df: DataFrame, name: str = "doc_id") -> DataFrame:
    """``df`` with an id that crossed as text turned back into a number."""
    return df.withColumn(name, F.col(name).cast("long"))


def lower_words(text: str | None) -> list[bytes]:
    """Words of a text as UTF-8, split at ASCII white space, A-Z in lower case; none for null."""
    return text.encode("utf-8", "replace").translate(LOWER).split() if text else []


def remembered(key: str, make: Callable[[], object]) -> object:
    """What ``make`` gives, kept for all later tasks of the same Python worker.

    It hangs on the interpreter because functions may reach workers by value,
    each task then getting its own copy of a module's variables.
    """
    memory = sys.__dict__.setdefault("_rivulet_memory", {})
    if key not in memory:
        memory[key] = make()
    return memory[key]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer's file; tasks receive the content, so only the driver needs the folder.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()
