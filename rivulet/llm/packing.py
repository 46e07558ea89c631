"""Best-fit packing of tokenised documents into sequences of a fixed capacity.

Placing works in bulk-synchronous rounds over lengths, longest first.  In a
round all pieces of one length look for the smallest gaps that hold them;
the n-th piece takes the n-th place, so no two claim the same, and the gaps
shrink for the next round.  Rows of equal length are alike to the packing:
the rounds therefore run on counts of pieces and of equal gaps, at most
``capacity`` of each whatever the size of the corpus, and the rows are only
numbered within their length and looked up in the finished plan.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from unicodedata import normalize

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rivulet.llm.common import id_text, remembered, stored, table, tokenizer_file, with_long_id

END_ID = 1  # closes every document
PIECES = ("doc_id string, piece int, start long, length long, ids_crc32 long, "
          "task int, place_in_task long")
PLAN = ["length", "first_rank", "pieces", "first_sequence", "per_sequence", "offset"]


class WordIds(dict):
    """Token ids of words, as unsigned 32-bit little-endian bytes; at most ``keep`` words are remembered.

    The vocabulary drops white space, so a text's ids are those of its words in order.
    """

    def __init__(self, tokenizer_json: str, keep: int = 1_000_000):
        super().__init__()
        self.tokenizer, self.keep = Tokenizer.from_str(tokenizer_json), keep

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if b"<" not in word and word != (lower := word.lower()):  # the vocabulary is lower case but for its special strings
            ids = self[lower]
        elif len(text) > 1 and text[-1] in ".,:;!?" and normalize("NFC", text[-2]).lower().isalpha():  # a mark after a letter is cut off
            ids = self[word[:-1]] + self[word[-1:]]
        else:
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self) < self.keep and len(word) < 40:
            self[word] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.encode("utf-8", "replace").split()))


def cut_pieces(docs: DataFrame, tokenizer_json: str, capacity: int) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and cut them into pieces of at most ``capacity`` tokens.

    Each piece also gets its task and its place among that task's pieces of equal length.
    """
    spec, digest = docs.sparkSession.sparkContext.broadcast(tokenizer_json), zlib.crc32(tokenizer_json.encode())

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = remembered(f"word ids {digest}", lambda: WordIds(spec.value))
        task, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.doc_id, batch.text):
                ids = vocabulary.of_text(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    length = len(part) // 4
                    rows.append((doc_id, piece, at // 4, length, zlib.crc32(part), task, seen[length]))
                    seen[length] += 1
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")])

    return with_long_id(docs.select(id_text(), F.coalesce("text", F.lit("")).alias("text")).mapInPandas(cut, PIECES))


def plan_rounds(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit placement of ``counts`` (pieces by length), one round per length, longest first.

    Rows (see PLAN): from ``first_rank`` on, ``pieces`` pieces of a length go
    ``per_sequence`` each to the sequences from ``first_sequence`` on, the
    first at ``offset``.  Every use of a gap leaves less than half of it, so
    there are at most a few rows for each of the ``capacity`` lengths.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # by size: runs of equally filled sequences (first, how many)
    sizes = 0  # bit g is set if there are gaps of size g
    plan, sequences = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            fitting = sizes >> length
            if fitting:  # the successor of the length among the gaps
                gap = length + (fitting & -fitting).bit_length() - 1
                first, many = gaps[gap].pop()
                if not gaps[gap]:
                    sizes ^= 1 << gap
            else:
                gap = capacity
                first, many = sequences, -(-left // (capacity // length))
                sequences += many
            each = gap // length
            placed = min(left, many * each)
            plan.append((length, rank, placed, first, each, capacity - gap))
            full, rest = divmod(placed, each)
            for start, run, size in ((first, full, gap - each * length), (first + full, int(rest > 0), gap - rest * length),
                                     (first + full + (rest > 0), many - full - (rest > 0), gap)):
                if run and size:
                    gaps.setdefault(size, []).append((start, run))
                    sizes |= 1 << size
            rank, left = rank + placed, left - placed
    return np.array(plan, np.int64).reshape(-1, len(PLAN))


def place(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to ``pieces`` (length, task, place_in_task and any other columns)."""
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("pieces"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "task", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    by_length = {r.length: r.pieces for r in pieces.groupBy("length").agg(F.count("*").alias("pieces")).collect()}
    plan = pieces.sparkSession.sparkContext.broadcast(plan_rounds(by_length, capacity))

    def look_up(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        rows = plan.value  # grouped by length, ranks rising
        order = np.lexsort((rows[:, 1], rows[:, 0]))
        rows = rows[order]
        keys = (rows[:, 0] << 48) + rows[:, 1]
        found = rows[np.searchsorted(keys, (length.to_numpy() << 48) + rank.to_numpy(), "right") - 1]
        nth = rank.to_numpy() - found[:, 1]
        return pd.DataFrame({"sequence_id": found[:, 3] + nth // found[:, 4],
                             "offset": found[:, 5] + nth % found[:, 4] * length.to_numpy()})

    placed = F.pandas_udf(look_up, "sequence_id long, offset long")
    return (pieces.join(before, ["length", "task"])
            .withColumn("_at", placed("length", F.col("before") + F.col("place_in_task")))
            .select(*[c for c in pieces.columns if c not in ("task", "place_in_task")], "_at.sequence_id", "_at.offset"))


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = 4096) -> DataFrame:
    """Pack all of ``docs`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    Returns a row per piece: doc_id, piece, start, length, ids_crc32 (of its
    ids as unsigned 32-bit little-endian numbers), sequence_id and offset.
    Only documents longer than a sequence are cut.  A null text counts as
    empty: its end token alone.  Repeated rows are packed each; other columns
    are ignored; no rows give no sequences.
    """
    return place(stored(cut_pieces(docs, tokenizer_json, capacity), "packing", "pieces"), capacity)


def pack_all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into sequences of 4096 tokens."""
    return pack_documents(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
