"""Hooks for callers' own Python logic.

Each hook runs Python over batches of rows, never one JVM round trip per
row.  Prefer the native operators where one exists; these exist for logic
that a caller supplies.

* ``map_column``      - one-value function over a column (Arrow-optimised UDF)
* ``map_records``     - whole-record function or filter (``mapInArrow``)
* ``expand_records``  - generator over records, zero or more rows each (UDTF)
* ``aggregate_with``  - per-key function over a key's values, combined in
                        two levels so no single task sees a whole hot key
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this library's functions to Python workers by value, so that callers'
# code built on it runs on executors that do not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules["rivulet"])

_ARROW = {
    T.StringType: pa.string(),
    T.LongType: pa.int64(),
    T.IntegerType: pa.int32(),
    T.DoubleType: pa.float64(),
    T.BooleanType: pa.bool_(),
    T.DateType: pa.date32(),
    T.BinaryType: pa.binary(),
}


def arrow_schema(schema: T.StructType) -> pa.Schema:
    fields = []
    for f in schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            fields.append(pa.field(f.name, pa.timestamp("us", tz="UTC")))
        else:
            fields.append(pa.field(f.name, _ARROW[type(f.dataType)]))
    return pa.schema(fields)


def map_column(df: DataFrame, col: str, fn: Callable[[object], object], out: str,
               dtype: str | T.DataType = "string") -> DataFrame:
    """Add ``out`` = ``fn(value)`` for each value of ``col``."""
    udf = F.udf(fn, dtype, useArrow=True)
    return df.withColumn(out, udf(F.col(col)))


def map_records(df: DataFrame, fn: Callable[[dict], dict | None], schema: T.StructType) -> DataFrame:
    """Apply ``fn`` to every record (a dict); ``None`` drops the record.

    Values cross as Arrow, so 64-bit integers stay exact.
    """
    target = arrow_schema(schema)
    names = [f.name for f in schema.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for rec in batch.to_pylist():
                res = fn(rec)
                if res is not None:
                    out.append({n: res.get(n) for n in names})
            yield pa.RecordBatch.from_pylist(out, schema=target)

    return df.mapInArrow(run, schema)


def expand_records(df: DataFrame, generator: type, schema: str | T.StructType,
                   args: Sequence[str | Column], keep: Sequence[str] = ()) -> DataFrame:
    """Run a caller's generator class (with an ``eval`` method) on each record.

    ``generator.eval(*args)`` yields zero or more output rows per record;
    ``keep`` columns of the record are carried beside them.  Rows cross in
    pickled batches, since Arrow would make each record a batch of its own.
    """
    tvf = F.udtf(generator, returnType=schema)
    inputs = df.select(*keep, *[(F.col(a) if isinstance(a, str) else a).alias(f"_arg{i}")
                                for i, a in enumerate(args)])
    out = inputs.lateralJoin(tvf(*[F.col(f"_arg{i}").outer() for i in range(len(args))]))
    return out.drop(*[f"_arg{i}" for i in range(len(args))])


def aggregate_with(df: DataFrame, keys: Sequence[str], col: str, fn: Callable, merge: Callable, out: str,
                   dtype: str | T.DataType = "bigint") -> DataFrame:
    """Per key, ``fn`` over the key's non-null values of ``col``.

    ``fn`` receives a pandas Series and returns one value; ``merge`` receives
    a Series of such values of one key and returns theirs together.  A count
    is ``len`` merged by ``sum``.  ``fn`` runs on each Arrow batch where it is
    read, so only one value per key and batch crosses the network, and no task
    holds more than a batch.  A key whose values are all null receives ``fn``
    of an empty series.
    """
    keys = list(keys)
    dtype_name = dtype if isinstance(dtype, str) else dtype.simpleString()
    value_type = df.schema[col].dataType
    empty = fn(pd.Series([], dtype="int64"))
    placeholder = empty if empty is not None else ("" if dtype_name == "string" else 0)
    part_schema = T.StructType(
        [df.schema[k] for k in keys]
        + [T.StructField("_p", T.DataType.fromDDL(dtype_name) if isinstance(dtype, str) else dtype, True),
           T.StructField("_has", T.BooleanType(), False)]
    )
    target = arrow_schema(part_schema)

    def partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frame = batch.to_pandas(integer_object_nulls=True)
            present = frame[frame[col].notna()]
            present = present.assign(**{col: present[col].astype(_PANDAS_DTYPES.get(type(value_type), object))})
            results = {_plain_key(k): fn(v) for k, v in present.groupby(keys, dropna=False, sort=False)[col]}
            rows = []
            for key in map(_plain_key, frame[keys].drop_duplicates().itertuples(index=False, name=None)):
                # a key without values gets a placeholder, never a null: a null
                # would turn the whole integer column into floats on the way back
                value, has = (results[key], True) if key in results else (placeholder, False)
                rows.append(dict(zip(keys, key)) | {"_p": value, "_has": has})
            yield pa.RecordBatch.from_pylist(rows, schema=target)

    @F.pandas_udf(dtype_name)
    def combine(p: pd.Series, has: pd.Series) -> int:
        present = p[has.astype(bool)]
        return merge(present) if len(present) else empty

    return df.select(*keys, col).mapInArrow(partials, part_schema).groupBy(*keys).agg(combine("_p", "_has").alias(out))


def _plain_key(key) -> tuple:
    """A group key as a tuple with missing parts as None (pandas may give NaN)."""
    key = key if isinstance(key, tuple) else (key,)
    return tuple(None if pd.isna(k) else k for k in key)


_PANDAS_DTYPES = {T.LongType: "int64", T.IntegerType: "int64", T.DoubleType: "float64"}
