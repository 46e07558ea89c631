"""Record parsing and validation.

Each parser adds the typed fields of a declared schema to the input frame and
an ``_error`` column: null for an accepted record, otherwise a short reason.
``accepted`` and ``rejected`` split the result, so one parse feeds both the
load and its quarantine.  Everything is a native expression: no Python runs
per record, and the parsers work on batch and streaming frames alike.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions.text import DECIMAL_PATTERN, INTEGER_PATTERN, is_integer_text, read_decimal, read_integer
from rivulet.functions.time import ISO_INSTANT_PATTERN, parse_iso_instant

ERROR = "_error"
_JSON = "_json"
_PARTS = "_parts"
# The last non-blank character of a JSON object text.
_ENDS_WITH_OBJECT = r"[}][ \t\r\n]*\z"
# Follows the line in the array it is parsed as, so that anything after the object shows.
_AFTER = "_after_the_object"

# Strict JSON: no single quotes, no NaN/Infinity tokens.
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def _evaluate_once(df: DataFrame, keep: Sequence[str], exprs: dict[str, Column]) -> DataFrame:
    """Evaluate ``exprs`` once per row behind a generator.

    The optimiser pushes filters through projections by substituting the
    projected expressions, which would re-run a parse once per reference in
    the filter.  A filter cannot be pushed below the generator that
    produces the columns it tests, so the parse runs exactly once.
    """
    packed = F.array(F.struct(*[e.alias(n) for n, e in exprs.items()]))
    return df.select(*keep, F.inline(packed))


def _first_error(checks: Sequence[tuple[Column, str]]) -> Column:
    """The message of the first check that holds, else null."""
    expr = None
    for cond, msg in checks:
        expr = F.when(cond, F.lit(msg)) if expr is None else expr.when(cond, F.lit(msg))
    return expr if expr is not None else F.lit(None).cast("string")


def _typed(text: Column, dtype: T.DataType) -> tuple[Column, Column | None]:
    """(typed value, condition that the non-null text fails the type)."""
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return read_integer(text).try_cast(dtype), text.isNotNull() & ~is_integer_text(text)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        value = text.try_cast(dtype)
        return value, text.isNotNull() & value.isNull()
    if isinstance(dtype, T.BooleanType):
        value = text.try_cast(dtype)
        return value, text.isNotNull() & value.isNull()
    if isinstance(dtype, T.TimestampType):
        value = parse_iso_instant(text)
        return value, text.isNotNull() & value.isNull()
    return text, None


def parse_json(
    df: DataFrame,
    schema: T.StructType,
    source: str = "line",
    exact_keys: bool = False,
    derived: dict[str, Column] | None = None,
    checks: Sequence[tuple[Column, str]] = (),
    lenient: Sequence[str] = (),
) -> DataFrame:
    """Parse a column of JSON object text into the fields of ``schema``.

    A record is rejected when it is not one JSON object (truncated text, an
    empty line, an array), or when a non-null value does not fit its
    declared type.  Numbers may be sent as JSON numbers or as strings holding
    them.  Absent keys give null and extra keys are ignored, unless
    ``exact_keys`` demands exactly the declared key set (nulls allowed).
    ``derived`` adds columns computed from the typed fields, and ``checks``
    are further ``(condition, reason)`` pairs over them that also reject a
    record.  Fields named in ``lenient`` become null instead of rejecting
    the record when their value does not fit.

    The text is parsed once; values are typed once, in a projection, and the
    verdict is evaluated once per record behind a generator.
    """
    # Read as an array of the line and a marker: a second object in the line
    # makes it longer, and other text after the first one breaks it.
    text_schema = T.ArrayType(T.StructType([T.StructField(n, T.StringType(), True) for n in (*schema.fieldNames(), _AFTER)]))
    src = F.col(source)
    names = [f.name for f in schema.fields]
    keep = [c for c in df.columns if c not in names and c not in (derived or {})]
    text = F.concat(F.lit("["), src, F.lit(f',{{"{_AFTER}":"1"}}]'))
    parsed = df.withColumn(_JSON, F.from_json(text, text_schema, _JSON_OPTIONS))
    j = F.get(_JSON, 0)
    typed = parsed.select(*keep, _JSON, *[_typed(j[f.name], f.dataType)[0].alias(f.name) for f in schema.fields])
    if derived:
        typed = typed.withColumns(derived)
    errors: list[tuple[Column, str]] = [
        (~F.coalesce((F.size(_JSON) == 2) & j.isNotNull() & (F.get(_JSON, 1)[_AFTER] == "1") & src.rlike(_ENDS_WITH_OBJECT),
                     F.lit(False)), "not a JSON object"),
    ]
    if exact_keys:
        expected = F.array(*[F.lit(n) for n in sorted(names)])
        errors.append(
            (~F.coalesce(F.sort_array(F.json_object_keys(src)) == expected, F.lit(False)),
             "keys differ from " + ",".join(names))
        )
    for f in schema.fields:
        if isinstance(f.dataType, T.StringType) or f.name in lenient:
            continue
        errors.append((j[f.name].isNotNull() & F.col(f.name).isNull(),
                       f"{f.name} is not a valid {f.dataType.simpleString()}"))
    errors += list(checks)
    outputs = {n: F.col(n) for n in names + list(derived or {})}
    return _evaluate_once(typed, keep, {**outputs, ERROR: _first_error(errors)})


def _field_pattern(dtype: T.DataType, sep: str) -> str:
    """Regular expression of one delimited field of ``dtype``, empty allowed."""
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        body = INTEGER_PATTERN.removeprefix("^").removesuffix(r"\z")
    elif isinstance(dtype, (T.DoubleType, T.FloatType)):
        body = DECIMAL_PATTERN.removeprefix("^").removesuffix(r"\z")
    elif isinstance(dtype, T.TimestampType):
        body = ISO_INSTANT_PATTERN.removeprefix("^").removesuffix(r"\z")
    else:
        return f"[^{re.escape(sep)}]*"
    return f"(?:{body})?"


def line_pattern(schema: T.StructType, sep: str = ",") -> str:
    """Regular expression of a whole line: each present field fits its type.

    Trailing fields may be missing; anything after the last declared field
    is ignored.
    """
    s = re.escape(sep)
    fields = [_field_pattern(f.dataType, sep) for f in schema.fields]
    tail = f"(?:{s}.*)?"
    for f in reversed(fields[1:]):
        tail = f"(?:{s}{f}{tail})?"
    return rf"(?s)^{fields[0]}{tail}\z"


def parse_delimited(
    df: DataFrame,
    schema: T.StructType,
    source: str = "line",
    sep: str = ",",
) -> DataFrame:
    """Split lines at every ``sep`` and type the fields of ``schema`` by position.

    No quoting, trimming or header handling: a quoted separator shifts the
    fields.  Missing and empty fields are null; extra fields are ignored.  A
    line is rejected when it is empty or a non-empty field fails its type
    (integers; plain decimals, so NaN and n/a fail; ISO-8601 times with a
    zone).  One regular expression checks the whole line; the per-field
    reason is worked out only for rejected lines.
    """
    src = F.col(source)
    split = df.withColumn(_PARTS, F.split(src, re.escape(sep), -1))
    parts = F.col(_PARTS)
    texts = {f.name: F.nullif(F.get(parts, i), F.lit("")) for i, f in enumerate(schema.fields)}
    values, reasons, overflow = {}, [], []
    for i, f in enumerate(schema.fields):
        text = texts[f.name]
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            value = read_decimal(text).cast(f.dataType)
            bad = text.isNotNull() & value.isNull()
        else:
            value, bad = _typed(text, f.dataType)
        if isinstance(f.dataType, (T.StringType,)):
            values[f.name] = text
            continue
        values[f.name] = text.try_cast(f.dataType)
        reasons.append((bad, f"field {i + 1} ({f.name}) is not a valid {f.dataType.simpleString()}"))
        # a well-formed value can still fail: an impossible date, an integer beyond 64 bits
        overflow.append(text.isNotNull() & F.col(f.name).isNull())
    shape_ok = src.rlike(line_pattern(schema, sep))
    fits = shape_ok & ~reduce(lambda a, b: a | b, overflow) if overflow else shape_ok
    error = (
        F.when(src.isNull() | (src == ""), F.lit("empty line"))
        .when(~fits, F.coalesce(_first_error(reasons), F.lit("fields do not fit their types")))
    )
    keep = [c for c in df.columns if c not in values]
    typed = split.select(*keep, _PARTS, *[v.alias(n) for n, v in values.items()])
    return _evaluate_once(typed, keep, {**{n: F.col(n) for n in values}, ERROR: error})


def split_fields(source: str | Column, names: Sequence[str], sep: str = ",") -> list[tuple[str, Column]]:
    """The first ``len(names)`` fields of a delimited line as raw text, by name."""
    src = F.col(source) if isinstance(source, str) else source
    parts = F.split(src, re.escape(sep), -1)
    return [(n, F.get(parts, i)) for i, n in enumerate(names)]


def conform(df: DataFrame, schema: T.StructType, keep: Sequence[str] = ()) -> DataFrame:
    """Fit a frame to a sink's declared names and types, in declared order.

    Text is converted with ``try_cast``; a non-null value that does not
    convert sets ``_error`` instead of silently becoming null.  Columns in
    ``keep`` are carried along after the declared ones.
    """
    values, errors = [], []
    for f in schema.fields:
        c = F.col(f.name)
        if df.schema[f.name].dataType == f.dataType:
            values.append(c.alias(f.name))
            continue
        v = c.try_cast(f.dataType)
        values.append(v.alias(f.name))
        errors.append((c.isNotNull() & v.isNull(), f"{f.name} does not fit {f.dataType.simpleString()}"))
    prior = [F.col(ERROR)] if ERROR in df.columns else []
    err = F.coalesce(*prior, _first_error(errors)) if prior else _first_error(errors)
    return df.select(*values, *[F.col(k) for k in keep], err.alias(ERROR))


def keep_raw_for_rejects(df: DataFrame, raw: Sequence[str]) -> DataFrame:
    """Null the raw ``raw`` columns of accepted records.

    A parsed frame that feeds both a load and its quarantine is held (cached)
    between the two writes; only rejected records still need their raw
    text, so accepted ones do not carry it.
    """
    bad = F.col(ERROR).isNotNull()
    return df.withColumns({c: F.when(bad, F.col(c)) for c in raw if c in df.columns})


def accepted(df: DataFrame) -> DataFrame:
    """Records without an error, without the error column."""
    return df.where(F.col(ERROR).isNull()).drop(ERROR)


def rejected(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rejected records: the given original columns plus ``error``."""
    return df.where(F.col(ERROR).isNotNull()).select(*columns, F.col(ERROR).alias("error"))
