"""Benchmark decontamination: which words of a document repeat a passage of a test set.

Every window of consecutive item words goes into an Aho-Corasick automaton,
which finds all their occurrences in one scan of a document's normalised
text.  Normalising replaces bytes one for one, so a place found in it is the
same place in the original.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import id_text, table, with_long_id

# Words are runs of letters and digits, and of anything outside ASCII; the rest becomes a space.
NORMAL = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
WORD = re.compile(rb"[^ ]+")

FOUND = "doc_id string, n_words long, n_hit long, item_ids array<string>, spans array<struct<start:long,end:long>>"


def normal(text: str | None) -> bytes:
    return text.encode("utf-8", "replace").translate(NORMAL) if text else b""


def automaton(items: list[tuple[str | None, str | None]], window: int) -> ahocorasick.Automaton | None:
    """Automaton over the windows of ``items`` (id, text); a window's value: its words and the items that have it.

    An item of fewer words is one window.  None if no item has words.
    """
    holders: dict[bytes, set] = {}
    lengths: dict[bytes, int] = {}
    for item_id, text in items:
        words = normal(text).split()
        for i in range(max(1, len(words) - window + 1) if words else 0):
            part = words[i:i + window]
            key = b" %b " % b" ".join(part)
            holders.setdefault(key, set()).add(item_id)
            lengths[key] = len(part)
    if not holders:
        return None
    found = ahocorasick.Automaton()
    for key, ids in holders.items():
        found.add_word(key.decode("latin-1"), (lengths[key], tuple(ids)))
    found.make_automaton()
    return found


def occurrences(flat: bytes, found: ahocorasick.Automaton) -> list[tuple[int, tuple[int, tuple]]]:
    """Every occurrence in a normalised text: where it ends, its words, and the items that have it."""
    return list(found.iter((b" %b " % b" ".join(flat.split())).decode("latin-1")))


def summary(text: str | None, flat: bytes, matches: list) -> tuple[int, int, list[str], list[tuple[int, int]]]:
    """Words, words inside occurrences, items that occur, and hit stretches in characters of the original."""
    places = [m.span() for m in WORD.finditer(flat)] if matches else None
    if not places:
        return len(flat.split()), 0, [], []
    ends = np.cumsum([b - a + 1 for a, b in places])
    edges, items = np.zeros(len(places) + 1, np.int64), set()
    for end, (length, ids) in matches:
        last = int(np.searchsorted(ends, end))
        edges[last - length + 1] += 1
        edges[last + 1] -= 1
        items.update(ids)
    hit = np.cumsum(edges[:-1]) > 0
    turns = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]])))
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    chars = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])  # characters before each byte
    spans = [(int(chars[places[a][0]]), int(chars[places[b - 1][1]])) for a, b in zip(turns[::2], turns[1::2])]
    return len(places), int(hit.sum()), sorted(i for i in items if i is not None), spans


class BenchmarkScan:
    """Finds the windows of a benchmark in batches of texts.

    The test set goes to the tasks in blocks of at most about ``block_chars``
    characters (a larger item is a block of its own).  A task holds the
    automaton of one block at a time, so memory does not bound the test set;
    with several blocks it gathers texts of about ``held_chars`` characters
    before it goes over the blocks, so as to build each automaton rarely.
    Disk does: all blocks pass through the driver and are broadcast, so the
    whole test set must fit the local disk of the driver and of each executor.
    """

    def __init__(self, benchmark: DataFrame, window: int = 10, block_chars: int = 32_000_000,
                 held_chars: int = 64_000_000):
        context = benchmark.sparkSession.sparkContext
        self.window, self.held_chars, self.blocks, block, size = window, held_chars, [], [], 0
        items = benchmark.select(F.col("item_id").cast("string"), "text").where("text IS NOT NULL")
        for row in items.toLocalIterator():
            if block and size + len(row.text) > block_chars:
                self.blocks.append(context.broadcast(block))
                block, size = [], 0
            block.append((row.item_id, row.text))
            size += len(row.text)
        self.blocks.append(context.broadcast(block))

    def batches(self, frames: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[tuple]]]:
        """Each frame (with a column text) and the summary of each of its texts."""
        if len(self.blocks) == 1:
            only = automaton(self.blocks[0].value, self.window)
            for frame in frames:
                yield from self._scanned([frame], [only])
            return
        held, size = [], 0
        for frame in frames:
            held.append(frame)
            size += sum(len(t) for t in frame.text if t)
            if size >= self.held_chars:
                yield from self._scanned(held, self._automata())
                held, size = [], 0
        yield from self._scanned(held, self._automata())

    def _automata(self) -> Iterator[ahocorasick.Automaton | None]:
        return (automaton(block.value, self.window) for block in self.blocks)

    @staticmethod
    def _scanned(frames: list[pd.DataFrame], automata: Iterable[ahocorasick.Automaton | None]
                 ) -> Iterator[tuple[pd.DataFrame, list[tuple]]]:
        """``frames`` and their summaries, after one scan for each of ``automata``."""
        flat = [[normal(t) for t in frame.text] for frame in frames]
        matches = [[[] for _ in texts] for texts in flat]
        for found in automata if frames else ():
            for texts, own in zip(flat, matches) if found else ():
                for text, hits in zip(texts, own):
                    hits += occurrences(text, found)
        for frame, texts, own in zip(frames, flat, matches):
            yield frame, [summary(t, f, m) for t, f, m in zip(frame.text, texts, own)]


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): what of ``benchmark`` (item_id, text) it repeats.

    Returns n_words, n_hit (words inside any occurrence of a window of
    ``window`` item words), item_ids (sorted as strings) and spans of hit text
    in characters of the original.  Null or wordless texts have no words and
    no hits; wordless items never occur; a null item_id counts as a hit but
    names no item.
    """
    scan = BenchmarkScan(benchmark, window)

    def look(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, found in scan.batches(frames):
            rows = [(d, *f) for d, f in zip(frame.doc_id, found)]
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_hit", "item_ids", "spans"])

    return with_long_id(docs.select(id_text(), "text").mapInPandas(look, FOUND))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without the rows whose text repeats any window of ``benchmark``, all columns kept.

    Null and wordless texts repeat nothing and stay, as do repeated rows.
    """
    scan = BenchmarkScan(benchmark, window)

    @F.pandas_udf("boolean")
    def clean(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for _, found in scan.batches(t.to_frame("text") for t in texts):
            yield pd.Series([hit == 0 for _, hit, _, _ in found], dtype=bool)

    return docs.where(clean("text"))


def find_benchmark_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items and words found in every document, the items as a digest."""
    found = find_benchmark(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
