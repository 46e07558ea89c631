"""Token counts of whole texts under a byte-level BPE vocabulary.

Merging a piece of text needs no token ids: a heap holds the rank of every
adjacent pair, the lowest is merged first, and each merge shortens a linked
list of symbols by one.  The count is the number of initial symbols less the
number of merges.  Pieces repeat, so each Python worker keeps a bounded store
of the counts it has worked out.
"""

from __future__ import annotations

import heapq
import json
import re
import zlib
from collections.abc import Callable, Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import id_text, remembered, table, tokenizer_file, with_long_id

# How byte-level BPE vocabularies of this family cut a text before merging.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A space at an end or beside other white space: only elsewhere does a space always begin a piece.
WIDE_SPACE = re.compile(r"^ | $| \s|\s ")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class Counts(dict):
    """Token counts by piece, worked out when first asked for; at most ``keep`` are remembered."""

    def __init__(self, count: Callable[[str], int], keep: int):
        super().__init__()
        self.count, self.keep = count, keep

    def __missing__(self, piece: str) -> int:
        n = self.count(piece)
        if len(self) < self.keep and len(piece) < 40:
            self[piece] = n
        return n


class TokenCounter:
    """Counts tokens of texts; ``keep`` bounds the number of remembered pieces."""

    def __init__(self, tokenizer_json: str, keep: int = 1_000_000):
        spec = json.loads(tokenizer_json)
        merges = spec["model"]["merges"]
        self.ranks = {tuple(m.split(" ") if isinstance(m, str) else m): i for i, m in enumerate(merges)}
        self.symbols = byte_symbols()
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = special and re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))))
        self.spaced = Counts(self.count_spaced, keep)  # by what follows a space
        self.bare = Counts(self.merged_length, keep // 8)

    def merged_length(self, piece: str) -> int:
        """Symbols left of one piece after merging the lowest-ranked adjacent pair until none is left."""
        ranks = self.ranks
        symbols = [self.symbols[b] for b in piece.encode("utf-8", "replace")]
        size = len(symbols)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(ranks[pair], i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
        heapq.heapify(heap)
        merges = 0
        while heap:
            _, i, (left, right) = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != left or j >= size or symbols[j] != right:
                continue  # one of the two was merged meanwhile
            merges += 1
            symbols[i], symbols[j] = left + right, ""
            after[i] = k = after[j]
            if k < size:
                before[k] = i
                if (rank := ranks.get(pair := (symbols[i], symbols[k]))) is not None:
                    heapq.heappush(heap, (rank, i, pair))
            if (h := before[i]) >= 0 and (rank := ranks.get(pair := (symbols[h], symbols[i]))) is not None:
                heapq.heappush(heap, (rank, h, pair))
        return size - merges

    def count_pieces(self, text: str) -> int:
        """Tokens of a stretch, cut by the vocabulary's pattern."""
        return sum(self.merged_length(p) if p == text else self.spaced[p[1:]] if p[0] == " " and len(p) > 1
                   else self.bare[p] for p in PIECE.findall(text))

    def count_spaced(self, word: str) -> int:
        return self.count_pieces(" " + word)

    def count_plain(self, text: str) -> int:
        """Tokens of a stretch without special strings; cut at its spaces where that changes nothing."""
        if WIDE_SPACE.search(text):
            return self.count_pieces(text)
        first, *words = text.split(" ")
        return self.count_pieces(first) + sum(map(self.spaced.__getitem__, words))

    def count(self, text: str | None) -> int:
        """Tokens of a text; special strings inside it are one token each."""
        if not text:
            return 0
        if not self.special:
            return self.count_plain(text)
        parts = self.special.split(text)
        return sum(map(self.count_plain, parts)) + len(parts) - 1


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int = 1024) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): UTF-8 bytes, tokens, and whether tokens exceed ``limit``.

    A null text counts as empty: no bytes, no tokens.  Repeated rows are
    counted each; other columns are ignored.
    """
    spec, digest = docs.sparkSession.sparkContext.broadcast(tokenizer_json), zlib.crc32(tokenizer_json.encode())

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = remembered(f"token counter {digest}", lambda: TokenCounter(spec.value))
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch.doc_id, "n_bytes": batch.n_bytes,
                                "n_tokens": [counter.count(t) for t in batch.text]})

    rows = docs.select(id_text(), F.coalesce("text", F.lit("")).alias("text"))
    counted = rows.withColumn("n_bytes", F.octet_length("text").cast("long")).mapInPandas(
        count, "doc_id string, n_bytes long, n_tokens long")
    return with_long_id(counted).withColumn("over_limit", F.col("n_tokens") > limit)


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE token counts of every document."""
    return count_tokens(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
