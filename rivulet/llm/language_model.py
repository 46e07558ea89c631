"""Score documents with a smoothed trigram model learnt from the corpus itself.

Documents are gathered into batches that number their own words, so that a
corpus crosses the cluster as distinct words and word sequences of batches
rather than as tokens.  Words go to the shard of their hash, which adds up their
counts and numbers them for the whole corpus, frequent ones first.  Word pairs,
then triples, go to the shard of their context, the words before the last; it
builds the Elias-Fano trie levels of what it has and looks up the sequences of
every batch.  Contexts too frequent for one shard are spread by the last word.

The probability of a word after a context is its discounted relative frequency
there plus what the discounts leave, shared out by the probabilities after the
context without its first word, and at last by how frequent words are overall;
unknown words have half a count.  Contexts count if they occurred at least
twice: one that occurred once tells no more than its own text.
"""

from __future__ import annotations

import tempfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import id_text, lower_words, stored, table, with_long_id
from rivulet.llm.ngram_trie import WORD_BITS, Trie, codes_per_decade, probabilities, taken

START, END = 0, 1  # stand for hashes of words: before a text's first word, and after its last
DISCOUNT = 0.8
LEAST = 2  # occurrences of a context
BATCH_TOKENS = 1_500_000
SHARD_TOKENS = 2_000_000

BATCH = "batch long, doc_ids array<string>, held_out binary, sizes binary, tokens binary, words binary, counts binary, n long"
NUMBERED = "batch long, doc_ids array<string>, held_out binary, sizes binary, tokens binary, ids binary, totals binary"
COUNTED = "batch long, shard int, ids binary, totals binary, n long, distinct long"
ASKED = "shard int, batch long, contexts binary, totals binary, followers binary, words binary, counts binary"
ANSWER = "batch long, shard int, level int, left binary, codes binary, counts binary"


def pack(values: np.ndarray, kind: str) -> bytes:
    """Numbers as compressed bytes, like bytes side by side."""
    width = np.dtype(kind).itemsize
    values, planes = values.astype(kind).view(f"<u{width}"), np.empty((width, len(values)), np.uint8)
    for i in range(width):
        planes[i] = values >> np.array(8 * i, values.dtype)  # keeps the lowest byte
    return zstandard.compress(planes, 1)


def unpack(data: bytes, kind: str) -> np.ndarray:
    raw = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(raw.T).view(kind).ravel()


class Numbers(dict):
    """Numbers words in the order they are first met."""

    def __missing__(self, word: bytes) -> int:
        self[word] = n = len(self)
        return n


def is_held_out(doc_id: str | None) -> bool:
    """A fifth of all documents, by their id, from which the model never learns."""
    return doc_id is not None and zlib.crc32(doc_id.encode()) % 5 == 1


def into_batches(docs: DataFrame) -> DataFrame:
    """Batches of about BATCH_TOKENS tokens: their tokens as numbers of the batch's own words, and these words' hashes."""
    def gather(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, made = TaskContext.get().partitionId(), 0
        names, ids, texts, tokens = Numbers({b"": START, b" ": END}), [], [], 0

        def batch() -> pd.DataFrame:
            hashes = np.array([START, END, *(xxhash.xxh64_intdigest(w) for w in list(names)[2:])], np.uint64)
            sizes = np.array([len(t) for t in texts])
            held = np.array([is_held_out(i) for i in ids])
            flat = np.concatenate(texts)
            counts = np.bincount(flat[np.repeat(~held, sizes)], minlength=len(names))
            counts[START] = (~held).sum()
            order = np.argsort(hashes)  # by shard, and START and END stay first
            number = np.empty(len(order), np.int64)
            number[order] = np.arange(len(order))
            return pd.DataFrame({"batch": [(task << 32) + made], "doc_ids": [ids],
                                 "held_out": [pack(held, "u1")], "sizes": [pack(sizes, "<u4")], "tokens": [pack(number[flat], "<u4")],
                                 "words": [pack(hashes[order], "<u8")], "counts": [pack(counts[order], "<u4")], "n": [len(flat)]})

        for frame in frames:
            for doc_id, text in zip(frame.doc_id, frame.text):
                ids.append(doc_id)
                texts.append(np.array([*map(names.__getitem__, lower_words(text)), END], np.int64))
                tokens += len(texts[-1])
                if tokens >= BATCH_TOKENS:
                    yield batch()
                    made += 1
                    names, ids, texts, tokens = Numbers({b"": START, b" ": END}), [], [], 0
        if ids:
            yield batch()

    return docs.select(id_text(), "text").mapInPandas(gather, BATCH)


def shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def count_words(batches: DataFrame, shards: int) -> DataFrame:
    """For every batch and shard, the numbers and training counts of the batch's words there, in the order of their hashes.

    Numbers rise as words get rarer.  Beyond 2^32 distinct words the rarest share the last number.
    """
    def ask(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for batch, words, counts in zip(frame.batch, frame.words, frame.counts):
                words, counts = unpack(words, "<u8"), unpack(counts, "<u4")
                found, first = np.unique(shard_of(words, shards), return_index=True)
                yield pd.DataFrame([(shard, batch, pack(words[a:b], "<u8"), pack(counts[a:b], "<u4"))
                                    for shard, a, b in zip(found, first, [*first[1:], len(words)])],
                                   columns=["shard", "batch", "words", "counts"])

    def answer(asked: pd.DataFrame) -> pd.DataFrame:
        words = [unpack(w, "<u8") for w in asked.words]
        known, place = np.unique(np.concatenate(words), return_inverse=True)
        total = np.bincount(place, np.concatenate([unpack(c, "<u4") for c in asked.counts])).astype(np.int64)
        ids = np.empty(len(known), np.int64)
        ids[np.argsort(-total, kind="stable")] = END + 1 + np.arange(len(known)) * shards + asked["shard"].iloc[0]
        ids = np.where(known <= END, known.astype(np.int64), np.minimum(ids, 2 ** 32 - 1))
        tokens = total[known != START]
        cuts = np.cumsum([len(w) for w in words])[:-1]
        first = np.arange(len(asked)) == 0  # sums of the shard are told once
        return pd.DataFrame({"batch": asked.batch, "shard": asked["shard"], "ids": [pack(i, "<u4") for i in np.split(ids[place], cuts)],
                             "totals": [pack(t, "<i8") for t in np.split(total[place], cuts)],
                             "n": first * tokens.sum(), "distinct": first * (tokens > 0).sum()})

    asked = batches.select("batch", "words", "counts").mapInPandas(ask, "shard int, batch long, words binary, counts binary")
    return asked.groupBy("shard").applyInPandas(answer, COUNTED)


def number_words(batches: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Batches whose words stand in the order of their numbers in the corpus, with these and their training counts."""
    def number(batch: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        answers = answers.sort_values("shard")
        ids = np.concatenate([unpack(i, "<u4") for i in answers.ids])
        totals = np.concatenate([unpack(t, "<i8") for t in answers.totals])
        order = np.argsort(ids, kind="stable")
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        return batch[["batch", "doc_ids", "held_out", "sizes"]].assign(
            tokens=[pack(place[unpack(batch.tokens[0], "<u4")], "<u4")], ids=[pack(ids[order], "<u4")], totals=[pack(totals[order], "<i8")])

    return batches.drop("words", "counts", "n").groupBy("batch").cogroup(word_counts.groupBy("batch")).applyInPandas(number, NUMBERED)


def scattered(values: np.ndarray) -> np.ndarray:
    """Numbers spread evenly over 64 bits."""
    mixed = values.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Model:
    """What all tasks must agree on."""

    tokens: int  # of the texts learnt from
    distinct: int
    shards: int

    @property
    def per_decade(self) -> float:
        """Scale of the codes: no sequence is less likely than one seen once after a word that makes up the whole corpus."""
        return codes_per_decade((1 - DISCOUNT) / max(1, self.tokens))


class Sequences:
    """The distinct sequences of a context and a word in one batch, and which shards know them."""

    def __init__(self, batch: Batch, contexts: np.ndarray, totals: np.ndarray, before: np.ndarray, possible: np.ndarray):
        """``contexts`` and their training counts; for each token, the place of its context there, and whether training can have
        seen it after that.  Contexts that occurred less than LEAST times are not asked for."""
        size, shards = len(batch.ids), batch.model.shards
        keys, self.of_token = np.unique(before * size + batch.tokens, return_inverse=True)
        self.context, self.word = np.divmod(keys, size)
        self.contexts, self.totals, self.ids = contexts, totals, batch.ids
        self.learnt = np.bincount(self.of_token, batch.learnt, len(keys))
        known = np.zeros(len(keys), bool)
        known[self.of_token] = possible
        known &= totals[self.context] >= LEAST
        # A context with a large share of all tokens has several shards, chosen by the word.
        spread = np.minimum(1 + totals * shards // max(1, batch.model.tokens), shards)
        home = shard_of(scattered(contexts), shards)
        shard = home[self.context]
        wide = np.flatnonzero((spread > 1)[self.context])
        part = scattered(batch.ids)[self.word[wide]] % spread[self.context[wide]].astype(np.uint64)
        shard[wide] = (shard[wide] + part.astype(np.int64)) % shards
        place = shard * len(contexts) + self.context
        self.order = np.flatnonzero(known)
        self.order = self.order[np.argsort(place[self.order], kind="stable")]
        # Each of them holds a part of what the context leaves to unseen words, so all are asked.
        met = np.flatnonzero((np.bincount(before, minlength=len(contexts)) > 0) & (totals >= LEAST))
        many = spread[met]
        step = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        asked = np.sort((np.repeat(home[met], many) + step) % shards * len(contexts) + np.repeat(met, many))
        self.followers = np.bincount(np.searchsorted(asked, place[self.order]), minlength=len(asked))
        self.asked_shard, self.asked = np.divmod(asked, len(contexts))
        self.shard = shard[self.order]
        self.unknown = totals < LEAST

    def questions(self, batch: int) -> pd.DataFrame:
        """A row for each shard: contexts, and the words after each with how often this batch learns them."""
        rows = []
        for shard in np.flatnonzero(np.bincount(self.asked_shard)):
            a, b = np.searchsorted(self.asked_shard, [shard, shard + 1])
            c, d = np.searchsorted(self.shard, [shard, shard + 1])
            asked, own = self.asked[a:b], self.order[c:d]
            rows.append((shard, batch, pack(self.contexts[asked], "<u8"), pack(self.totals[asked], "<i8"), pack(self.followers[a:b], "<u4"),
                         pack(self.ids[self.word[own]], "<u4"), pack(self.learnt[own], "<u4")))
        return pd.DataFrame(rows, columns=[c.split()[0] for c in ASKED.split(", ")])

    def probabilities(self, answers: pd.DataFrame, per_decade: float) -> tuple[np.ndarray, np.ndarray]:
        """Of each sequence, the discounted frequency; of each context, what it leaves to a shorter one."""
        meaning = probabilities(per_decade)
        left = np.bincount(self.asked, meaning[joined(answers.left, "u1")], len(self.contexts))
        left[self.unknown] = 1.0
        return self.spread_out(meaning[joined(answers.codes, "u1")]), left

    def spread_out(self, replies: np.ndarray) -> np.ndarray:
        """Replies in the order of the questions as one value for each sequence, 0 where nothing was asked."""
        values = np.zeros(len(self.word), replies.dtype)
        values[self.order] = replies
        return values


def joined(parts: pd.Series, kind: str) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(unpack(p, kind) for p in parts)])


class Batch:
    """A numbered batch of texts, unpacked."""

    def __init__(self, row: pd.Series, model: Model):
        self.model, self.batch, self.doc_ids = model, row.batch, row.doc_ids
        self.ids, self.totals = unpack(row.ids, "<u4").astype(np.uint64), unpack(row.totals, "<i8")
        self.sizes, self.held = unpack(row.sizes, "<u4").astype(np.int64), unpack(row.held_out, "u1").astype(bool)
        self.tokens = unpack(row.tokens, "<u4").astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.learnt = np.repeat(~self.held, self.sizes)

    def pairs(self) -> Sequences:
        before = np.roll(self.tokens, 1)
        before[self.starts] = START
        return Sequences(self, self.ids, self.totals, before, self.totals[self.tokens] > 0)

    def triples(self, pairs: Sequences, answers: pd.DataFrame) -> Sequences:
        """``answers`` tell how often training saw each pair, the context of the word after it."""
        counts = pairs.spread_out(joined(answers.counts, "<i8"))
        before = np.roll(pairs.of_token, 1)
        before[self.starts] = len(counts)  # stands for two starts
        contexts = np.append(self.ids[pairs.word] << WORD_BITS | self.ids[pairs.context], np.uint64(START))
        return Sequences(self, contexts, np.append(counts, self.totals[START]), before, counts[pairs.of_token] > 0)


def look_up(questions: DataFrame, level: int, per_decade: float) -> DataFrame:
    """For every batch and shard, what the contexts asked for leave, and codes and counts of the words after them."""
    def answer(asked: pd.DataFrame) -> pd.DataFrame:
        asked = asked.sort_values("batch")  # a repeated task gives the same
        contexts = [unpack(c, "<u8") for c in asked.contexts]
        followers = [unpack(f, "<u4").astype(np.int64) for f in asked.followers]
        words = [unpack(w, "<u4") for w in asked.words]
        counts = joined(asked.counts, "<u4")
        seen = counts > 0
        owner = np.repeat(np.arange(sum(map(len, contexts))), np.concatenate(followers))[seen]
        with tempfile.TemporaryDirectory() as folder:
            trie = Trie(np.concatenate(contexts)[owner], np.concatenate(words)[seen], counts[seen], joined(asked.totals, "<i8")[owner],
                        DISCOUNT, per_decade, folder)
            rows = []
            for batch, *question in zip(asked.batch, contexts, followers, words):
                place, found = trie.search(*question)
                rows.append((batch, asked["shard"].iloc[0], level, pack(taken(trie.left, place), "u1"), pack(taken(trie.codes, found), "u1"),
                             pack(taken(trie.counts, found), "<i8") if level == 2 else None))
        return pd.DataFrame(rows, columns=[c.split()[0] for c in ANSWER.split(", ")])

    return questions.groupBy("shard").applyInPandas(answer, ANSWER)


def score_texts(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): log10 probability of its text under the model, and under word frequencies alone.

    Returns held_out, n_tokens (words and one end), n_known (tokens met in
    training), train_tokens, base_score and score.  Null, empty and wordless
    texts are an end alone.  A null doc_id is learnt from.  Repeated rows
    count and are scored each; other columns are ignored.
    """
    batches = stored(into_batches(docs), "language_model", "batches")
    shards = max(8, (batches.agg(F.sum("n")).first()[0] or 0) // SHARD_TOKENS)
    word_counts = stored(count_words(batches, shards), "language_model", "words")
    total = word_counts.agg(F.sum("n").alias("n"), F.sum("distinct").alias("distinct")).first()
    model = Model(total.n or 0, total.distinct or 0, shards)
    numbered = stored(number_words(batches, word_counts), "language_model", "numbered")

    def ask_pairs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, row in frame.iterrows():
                yield Batch(row, model).pairs().questions(row.batch)

    def ask_triples(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        batch = Batch(rows.iloc[0], model)
        return batch.triples(batch.pairs(), answers.sort_values("shard")).questions(batch.batch)

    def score(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        batch = Batch(rows.iloc[0], model)
        answers = answers.sort_values("shard")
        of_pairs, of_triples = answers[answers.level == 2], answers[answers.level == 3]
        pairs = batch.pairs()
        triples = batch.triples(pairs, of_pairs)
        frequency = (batch.totals + 0.5) / (model.tokens + 0.5 * (model.distinct + 1))
        seen, left = pairs.probabilities(of_pairs, model.per_decade)
        after_one = seen + left[pairs.context] * frequency[pairs.word]
        seen, left = triples.probabilities(of_triples, model.per_decade)
        after_two = seen[triples.of_token] + left[triples.context][triples.of_token] * after_one[pairs.of_token]
        return pd.DataFrame({
            "doc_id": batch.doc_ids, "held_out": batch.held, "n_tokens": batch.sizes,
            "n_known": np.add.reduceat((batch.totals > 0)[batch.tokens].astype(np.int64), batch.starts), "train_tokens": model.tokens,
            "base_score": np.add.reduceat(np.log10(frequency)[batch.tokens], batch.starts),
            "score": np.add.reduceat(np.log10(after_two), batch.starts)})

    pair_answers = stored(look_up(numbered.mapInPandas(ask_pairs, ASKED), 2, model.per_decade), "language_model", "pairs")
    by_batch = numbered.groupBy("batch")
    counts = pair_answers.select("batch", "shard", "counts").groupBy("batch")
    triple_answers = look_up(by_batch.cogroup(counts).applyInPandas(ask_triples, ASKED), 3, model.per_decade)
    return with_long_id(by_batch.cogroup(pair_answers.unionByName(triple_answers).groupBy("batch")).applyInPandas(
        score, "doc_id string, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document."""
    return score_texts(table(spark, data_dir, "documents"))
