"""Small helpers shared by the job modules."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import run_dir, table_path, use_utc
from rivulet.sources.readers import read_parquet

# What comes before the path in a file's address, such as s3://bucket or file://.
_SCHEME_AND_HOST = re.compile(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?")


def start(spark: SparkSession, job: str) -> tuple[str, str]:
    """Pin UTC and return (output folder, unique table-name suffix) for a run."""
    use_utc(spark)
    return run_dir(spark, job), uuid.uuid4().hex[:10]


def read_table_file(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` from a folder of Parquet tables."""
    use_utc(spark)
    return read_parquet(spark, table_path(data_dir, name))


def lines_from_text(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Text files at or below ``path`` as (line_id, file_name, line); line_id is null for plain files.

    Only line feeds end a line.  file_name is relative to ``path`` where that
    is an absolute folder, else the whole path.  With ``stream``, new files are
    taken as they arrive, each once.
    """
    use_utc(spark)
    reader = spark.readStream if stream else spark.read
    text = reader.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path)
    folder = _SCHEME_AND_HOST.sub("", path).rstrip("/") + "/"
    full = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    inside = F.regexp_replace(full, _SCHEME_AND_HOST.pattern, "")
    return text.select(
        F.lit(None).cast("bigint").alias("line_id"),
        F.when(inside.startswith(folder), F.substr(inside, F.lit(len(folder) + 1))).otherwise(full).alias("file_name"),
        F.col("value").alias("line"),
    )
