"""Ranked lexical search: the best documents for each query by the words they share.

Every task turns the documents it reads into small inverted indexes, one row
each.  A search goes over these rows one term after another, the rarest
first.  It keeps a running score (an accumulator) for each document met, and
starts no new ones once what the remaining terms can add stays below the k-th
best score so far; the scores of documents already met are completed exactly.

A term is a run of ASCII letters and digits and of all characters beyond
ASCII, with A-Z in lower case.  It weighs ``floor(1000 ln((2N + 2) / (2df +
1)))`` when df of N documents hold it, and a document in which it occurs tf
times gets that weight times ``10^9 tf div (1000 tf + 12 m)``, where m grows
with the document's length against the mean.  All scores are whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.common import stored, table
from rivulet.llm.words import byte_set, portions, split_words

# All of ASCII but letters and digits.
_PARTING = byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
# Terms of queries that one pass over the index looks up; this is what each task is sent.
_TERMS_PER_PASS = 500_000
# Rows of an index, of some megabytes each, that belong in one file: a task that reads or writes a file holds them all.
ROWS_PER_FILE = 4

_INDEX = ("documents long, words long, ids array<long>, lengths array<int>, "
          "terms array<string>, holders array<int>, places array<int>, counts array<int>")


def index_documents(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Inverted indexes over ``docs``, one row for every few thousand documents.

    ``holders`` says how many documents hold each of ``terms``; their places
    in ``ids`` and the term's occurrences follow in ``places`` and ``counts``.
    Only the columns ``text`` and ``id_column`` are read.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, "text"):
                words = split_words(part["text"], _PARTING)
                lengths = np.diff(words.first)
                n = len(lengths)
                pairs, counts = np.unique(words.ids * n + np.repeat(np.arange(n), lengths), return_counts=True)
                holders = np.bincount(pairs // n, minlength=len(words.values))
                numbers = [pa.array(c, pa.int32()) for c in (lengths, holders, pairs % n, counts)]
                columns = [part["id"], numbers[0], words.values, *numbers[1:]]
                lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns]
                totals = [pa.array([int(np.count_nonzero(lengths))]), pa.array([int(lengths.sum())])]
                yield pa.RecordBatch.from_arrays([*totals, *lists], _INDEX.replace(",", "").split()[::2])

    return docs.select(F.col(id_column).cast("long").alias("id"), "text").mapInArrow(build, _INDEX)


def _query_terms(queries: DataFrame, id_column: str) -> DataFrame:
    """Distinct terms of each query and how often it has them."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, "text"):
                words = split_words(part["text"], _PARTING)
                owner = np.repeat(np.arange(len(part)), np.diff(words.first))
                pairs, counts = np.unique(owner * max(len(words.values), 1) + words.ids, return_counts=True)
                query, term = np.divmod(pairs, max(len(words.values), 1))
                yield pa.RecordBatch.from_arrays(
                    [part["id"].take(pa.array(query)), words.values.take(pa.array(term)), pa.array(counts)],
                    ["query", "term", "times"])

    once = queries.select(F.col(id_column).cast("long").alias("id"), "text").groupBy("id").agg(F.max("text").alias("text"))
    return once.mapInArrow(split, "query long, term string, times long")


def search(index: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "item_id") -> DataFrame:
    """The ``k`` best documents of ``index`` for every query: query, rank (from 1), doc_id, score.

    ``index`` is what ``index_documents`` gives, written to files; of a large
    corpus with at most ``ROWS_PER_FILE`` rows in each.  Equal scores are ranked by ascending document id, null last.  Only scores above
    0 count, so a query may get fewer than ``k`` documents, and one without a
    known term none.  Of queries with the same id the one with the greatest
    text is taken; other columns are ignored.
    """
    spark = index.sparkSession
    size = index.agg(F.sum("documents").alias("n"), F.sum("words").alias("words")).first()
    n, words = size.n or 0, size.words or 0
    terms = stored(_query_terms(queries, id_column), "lexical_search", "terms")
    held = (index.select(F.inline(F.arrays_zip("terms", "holders"))).withColumnRenamed("terms", "term")
            .join(terms.select("term").distinct(), "term").groupBy("term").agg(F.sum("holders").alias("df")))
    weight = F.floor(1000 * F.log((2 * n + 2) / (2 * F.col("df") + 1)))
    passes = 1 + terms.count() // _TERMS_PER_PASS
    plan = stored(terms.join(held, "term").select(
        "query", "term", "df", (weight * F.col("times")).alias("weight"), F.pmod(F.xxhash64("query"), F.lit(passes)).alias("pass")),
        "lexical_search", "plan")
    found = None
    for i in range(passes):
        # the terms of one pass, a bounded number
        part = plan.where((F.col("pass") == i) & (F.col("weight") > 0)).orderBy("query", "df", "term").toArrow()
        best = index.select("ids", "lengths", "terms", "holders", "places", "counts").mapInArrow(
            _searcher(part, n, words, k), "query long, doc_id long, score long")
        found = best if found is None else found.unionByName(best)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        F.col("query").alias(id_column), "rank", "doc_id", "score")


def _searcher(plan: pa.Table, n: int, words: int, k: int):
    """A function that finds the best ``k`` documents of the index rows that a task reads, for each query of ``plan``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = plan["query"].combine_chunks().dictionary_encode(null_encoding="encode")
        of_query = queries.indices.to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(of_query)) + 1).tolist(), len(of_query)]
        asked = plan["term"].combine_chunks().dictionary_encode()
        term, weight = asked.indices.to_numpy(), plan["weight"].to_numpy()
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in cuts[1:]]  # scores and ids
        for batch in batches:
            for row in range(len(batch)):
                column = {name: batch[name][row].values for name in batch.schema.names}
                ids = column["ids"].fill_null(_NO_ID).to_numpy()
                m = 75 + 25 * column["lengths"].to_numpy().astype(np.int64) * n // max(words, 1)
                at = np.concatenate([[0], np.cumsum(column["holders"].to_numpy())])
                places, counts = column["places"].to_numpy(), column["counts"].to_numpy()
                where = pc.index_in(asked.dictionary, value_set=column["terms"]).fill_null(-1).to_numpy()
                lists = {}
                for t in np.flatnonzero(where >= 0):
                    low, high = at[where[t]], at[where[t] + 1]
                    docs, tf = places[low:high], counts[low:high].astype(np.int64)
                    gain = 1_000_000_000 * tf // (1000 * tf + 12 * m[docs])
                    lists[t] = docs, gain, int(gain.max())
                for q, (low, high) in enumerate(zip(cuts, cuts[1:])):
                    steps = [(*lists[t], w) for t, w in zip(term[low:high].tolist(), weight[low:high].tolist()) if t in lists]
                    if steps:
                        scores = _score(steps, len(ids), k, best[q][0])
                        met = np.flatnonzero(scores)
                        best[q] = _first(k, np.append(best[q][0], scores[met]), np.append(best[q][1], ids[met]))
        for q, (scores, ids) in enumerate(best):
            if len(scores):
                query = pa.array([plan["query"][cuts[q]].as_py()] * len(scores), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [query, pa.array(ids, mask=ids == _NO_ID), pa.array(scores)], ["query", "doc_id", "score"])

    return run


# Stands for a null id inside tasks; it sorts last, as null does in the result.
_NO_ID = np.iinfo(np.int64).max


def _first(k: int, scores: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores, equal ones by ascending id."""
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def _score(steps: list[tuple[np.ndarray, np.ndarray, int, int]], n: int, k: int, best: np.ndarray) -> np.ndarray:
    """Scores of ``n`` documents; those that cannot be among the ``k`` best may stay 0.

    ``steps`` has for each term its documents, their gains, the largest gain
    and the weight, rarest term first; ``best`` the highest scores known so far.
    """
    scores = np.zeros(n, np.int64)
    left = sum(most * w for _, _, most, w in steps)
    floor = int(best[-1]) if len(best) == k else 0
    growing = True
    for docs, gain, most, w in steps:
        if growing and left < floor:  # a document at the floor itself may still win by its id
            growing = False
        if not growing:
            met = scores[docs] > 0
            docs, gain = docs[met], gain[met]
        scores[docs] += w * gain
        left -= most * w
        if growing and n > k:
            floor = max(floor, int(np.partition(scores, n - k)[n - k]))
    return scores


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best of all documents for every benchmark item."""
    index = stored(index_documents(table(spark, data_dir, "documents")), "lexical_search", "index", ROWS_PER_FILE)
    return search(index, table(spark, data_dir, "benchmark"), k=20)
