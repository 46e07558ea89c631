"""Quality classifier: regularised quadratic discriminant over statistics of a document's text.

Each class has a mean and a covariance of the statistics, the latter shrunk
towards its own diagonal so that few or near-constant rows still give a
proper density.  A score is the posterior of the good class, from the
difference of the two log densities.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import id_text, stored, table, with_long_id

UPPER = bytes(range(65, 91))
LETTERS = UPPER + bytes(range(97, 123)) + bytes(range(128, 256))
MARKS = b".,;:'\"()?-"  # marks of ordinary prose
SPACE = b" \t\n\r\x0b\x0c"
DIGITS = b"0123456789"
STATISTICS = ["words", "word_length", "upper", "marks", "symbols", "digits", "repeats", "variety", "lines"]


def _odds(part: float, whole: float, usual: float) -> float:
    """Log odds of a share; ten counts at the ``usual`` share keep short texts near it."""
    return math.log((part + 10 * usual) / (max(whole - part, 0) + 10 * (1 - usual)))


def statistics(text: str | None) -> list[float]:
    """STATISTICS of a whole text; null is empty."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    n, size = len(words), len(raw)
    count = lambda kind: size - len(raw.translate(None, kind))
    letters, space, digits, marks = count(LETTERS), count(SPACE), count(DIGITS), count(MARKS)
    lines = raw.split(b"\n")
    return [
        math.log1p(n),
        math.log((size - space + 1) / (n + 1)),
        _odds(count(UPPER), letters, 0.03),
        _odds(marks, size - space, 0.03),
        _odds(size - space - letters - digits - marks, size - space, 0.003),
        _odds(digits, size - space, 0.003),
        _odds(sum(map(eq, words, words[1:])), n, 0.01),
        math.log((len(set(words)) + 1) / (n + 1) ** 0.8),
        _odds(len(lines) - len(set(lines)), len(lines), 0.01),
    ]


def with_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and ``x``, the statistics of each text."""
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch.doc_id, "x": [statistics(t) for t in batch.text]})

    return with_long_id(docs.select(id_text(), "text").mapInPandas(measure, "doc_id string, x array<double>"))


class Discriminant:
    """Densities of the two classes by their Cholesky factors, and the log odds of the good class."""

    def __init__(self, moments: dict[int, tuple[float, np.ndarray, np.ndarray]], shrinkage: float = 0.05):
        """``moments`` by label 0 and 1: rows, sums, and sums of products; a class without rows leaves no density."""
        self.parts = []
        total = sum(n for n, _, _ in moments.values())
        for label in (1, 0):
            n, sums, products = moments.get(label, (0, None, None))
            if not n:
                self.parts = []
                self.constant = 1.0 if label == 0 and total else 0.0 if total else 0.5
                return
            mean = sums / n
            cov = products / n - np.outer(mean, mean)
            cov = (1 - shrinkage) * cov + shrinkage * np.diag(np.diag(cov)) + 0.01 * np.eye(len(mean))
            factor = np.linalg.cholesky(cov)
            self.parts.append((mean, np.linalg.inv(factor), math.log(n / total) - np.log(np.diag(factor)).sum()))

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Posterior of label 1 for each row of statistics."""
        if not self.parts:
            return np.full(len(x), self.constant)
        good, bad = (base - 0.5 * (((x - mean) @ whiten.T) ** 2).sum(axis=1) for mean, whiten, base in self.parts)
        return 1 / (1 + np.exp(np.clip(bad - good, -500, 500)))


def fit(stats: DataFrame, labels: DataFrame) -> Discriminant:
    """Fit on all rows of ``stats`` (doc_id, x) that ``labels`` (doc_id, quality 0 or 1) marks; others are ignored."""
    size = len(STATISTICS)

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for label, rows in batch.groupby("quality"):
                x = np.stack(rows.x.to_numpy())
                yield pd.DataFrame({"quality": [label], "sums": [np.concatenate([[len(x)], x.sum(0), (x.T @ x).ravel()])]})

    known = labels.where("quality IN (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    sums = stats.join(known, "doc_id").select("quality", "x").mapInPandas(moments, "quality int, sums array<double>")
    rows = (sums.groupBy("quality").agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(1 + size + size * size)]).alias("sums"))
            .collect())
    return Discriminant({r.quality: (r.sums[0], np.array(r.sums[1:size + 1]),
                                     np.array(r.sums[size + 1:]).reshape(size, size)) for r in rows})


def score(stats: DataFrame, model: Discriminant) -> DataFrame:
    """Add score (0 to 1, higher: better) and predicted (1 from a score of 0.5) to ``stats``, in place of ``x``."""
    scored = F.pandas_udf(lambda x: pd.Series(model.scores(np.stack(x.to_numpy())) if len(x) else []), "double")
    return (stats.withColumn("score", scored("x")).drop("x")
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def held_out(doc_id: str = "doc_id") -> F.Column:
    """A third of all documents, by their id, on which the classifier never learns."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def classify(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): held_out, score and predicted, learnt from the other rows' ``labels``.

    Null, empty and very long texts are scored by their statistics like any
    other.  Repeated rows are scored each, and learnt from once for each label
    row of their id; other columns are ignored.  If
    one class has no labels every score is that of the other class; without
    labels it is 0.5.
    """
    stats = stored(with_statistics(docs), "quality", "statistics").withColumn("held_out", held_out())
    return score(stats, fit(stats.where("NOT held_out"), labels))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that the classifier predicts to be bad, all columns kept.

    Null and empty texts are judged by their statistics like any other, and
    repeated rows alike.  Without labels every row stays.
    """
    stats = stored(with_statistics(docs), "quality", "statistics")
    model = fit(stats.where(~held_out()), labels)

    @F.pandas_udf("boolean")
    def good(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.array([statistics(t) for t in texts]).reshape(-1, len(STATISTICS))) >= 0.5)

    return docs.where(good("text"))


def classify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document."""
    return classify(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
