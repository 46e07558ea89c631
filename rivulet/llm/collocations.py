"""Phrase collocations: word sequences that occur together more often than their parts suggest.

Every task keeps stripes: for each prefix, a counter of the words that follow
it.  A prefix is empty, a word or a phrase, so one structure holds words and
phrases of all lengths.  Stripes are merged element by element over the whole
corpus.  The merged ones give a phrase's occurrences, those of its parts, and
those of the longer phrases around it.

The elements of a stripe are dealt into buckets by the whole phrase, so the
long stripe of a prefix like "the" is merged in many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.common import stored, table
from rivulet.llm.words import byte_set, portions, split_words

_PARTING = byte_set(0x20, 0x09)
_BREAKING = byte_set(*b".,;:!?", (0x0A, 0x0D))
# Bytes of text whose phrases are counted at once, and those whose phrases one bucket receives on average.
_PORTION_BYTES = 3 << 20
_BUCKET_BYTES = 3 << 20


def _stripes(words: int, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function from documents to counted phrases of up to ``words`` words: a row for each language and bucket.

    No phrase holds a line feed, so these join the phrases of a row.  The
    empty phrase stands for all words of the language.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch["lang"].dictionary_encode()
            for i, lang in enumerate(langs.dictionary.to_pylist()):
                for part in portions(batch.filter(pc.equal(langs.indices, i)), "text", _PORTION_BYTES):
                    phrases, counts, at = _count(part["text"], words, buckets)
                    order = np.argsort(at, kind="stable")
                    bucket, starts = np.unique(at[order], return_index=True)
                    starts = pa.array(np.append(starts, len(order)), pa.int32())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(bucket), pa.string()), pa.array(bucket, pa.int64()),
                         pc.binary_join(pa.ListArray.from_arrays(starts, phrases.take(pa.array(order))), "\n"),
                         pa.ListArray.from_arrays(starts, pa.array(counts[order], pa.int32()))],
                        ["lang", "bucket", "phrases", "counts"])

    return count


def _count(texts: pa.Array, words: int, buckets: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Phrases in ``texts``, how often each occurs, and its bucket."""
    found = split_words(texts, _PARTING, _BREAKING)
    all_phrases, all_counts, all_buckets = [pa.array([""])], [[len(found.ids)]], [[0]]
    vocabulary = max(len(found.values), 1)
    digests = np.array([xxhash.xxh64_intdigest(w) for w in found.values.cast(pa.binary()).to_pylist()], np.uint64)
    # for each word, the number of the prefix that it follows; each prefix has a stripe of its next words
    prefix, at = np.zeros(len(found.ids), np.int64), np.arange(len(found.ids))
    phrases, digest = None, np.zeros(1, np.uint64)
    for _ in range(words):
        elements, place, counts = np.unique(prefix * vocabulary + found.ids[at], return_inverse=True, return_counts=True)
        stripe, word = np.divmod(elements, vocabulary)
        following = found.values.take(pa.array(word))
        phrases = following if phrases is None else pc.binary_join_element_wise(phrases.take(pa.array(stripe)), following, " ")
        digest = digest[stripe] * np.uint64(0x9E3779B97F4A7C15) + digests[word]
        all_phrases.append(phrases)
        all_counts.append(counts)
        all_buckets.append((digest >> np.uint64(20)) % np.uint64(buckets))
        # phrases that go on within their piece of text
        following_at = np.minimum(at + 1, len(found.ids) - 1)
        on = (at < following_at) & (found.piece[following_at] == found.piece[at])
        prefix, at = place[on], at[on] + 1
    return pa.concat_arrays(all_phrases), np.concatenate(all_counts), np.concatenate(all_buckets).astype(np.int64)


def _merge(min_count: int) -> Callable[[pa.Table], pa.Table]:
    """A function that adds up the counts of a bucket and keeps those of ``min_count`` or more, and that of all words."""
    def add(rows: pa.Table) -> pa.Table:
        phrases = pc.list_flatten(pc.split_pattern(rows["phrases"], "\n")).combine_chunks().dictionary_encode()
        counts = np.bincount(phrases.indices.to_numpy(), pc.list_flatten(rows["counts"]).to_numpy()).astype(np.int64)
        kept = np.flatnonzero((counts >= min_count) | pc.equal(phrases.dictionary, "").to_numpy(zero_copy_only=False))
        return pa.table({"lang": pa.array([rows["lang"][0].as_py()] * len(kept), pa.string()),
                         "phrase": phrases.dictionary.take(pa.array(kept)), "count": counts[kept]})

    return add


def collocations(docs: DataFrame, words: int = 3, min_count: int = 10, subsumed_at: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``words`` words of each language: lang, rank, phrase, a, l, r, n, score.

    Words lie between blanks and tabs; ``. , ; : ! ?`` and line ends break
    phrases.  ``a`` counts a phrase, ``l`` and ``r`` its two parts at the cut
    where ``score = 1000000 a a div (l r)`` is lowest, the first such cut, and
    ``n`` all words of the language.  Phrases of fewer than ``min_count``
    occurrences are left out, and so are those of which one longer phrase covers
    ``subsumed_at`` percent or more.  Ranks follow score, ``a`` and the phrase.

    A null language is ``und``; null and empty texts have no words; repeated
    rows count each time; other columns are ignored.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    buckets = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // _BUCKET_BYTES
    merged = (texts.mapInArrow(_stripes(words, buckets), "lang string, bucket long, phrases string, counts array<int>")
              .groupBy("lang", "bucket").applyInArrow(_merge(min_count), "lang string, phrase string, count long"))
    kept = stored(merged, "collocations", "counts")
    counts = kept.where("phrase <> ''")
    parts = F.split("phrase", " ")
    candidates = counts.withColumnRenamed("count", "a").withColumn("parts", parts).where(F.size("parts") > 1)

    def joined(start: Column, length: Column) -> Column:
        return F.array_join(F.slice("parts", start, length), " ")

    def known(name: str, count: str) -> DataFrame:
        return counts.select("lang", F.col("phrase").alias(name), F.col("count").alias(count))

    # the largest longer phrase around each phrase
    within = F.flatten(F.transform(
        F.sequence(F.lit(2), F.size("parts") - 1),
        lambda n: F.transform(F.sequence(F.lit(1), F.size("parts") - n + 1), lambda i: joined(i, n))))
    around = (candidates.where(F.size("parts") > 2).select("lang", F.explode(within).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    free = candidates.join(around, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < subsumed_at * F.col("a")))

    cuts = free.select("lang", "phrase", "a", "parts", F.explode(F.sequence(F.lit(1), F.size("parts") - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", joined(F.lit(1), F.col("cut")).alias("left"),
        joined(F.col("cut") + 1, F.size("parts")).alias("right"))
    cuts = cuts.join(known("left", "l"), ["lang", "left"]).join(known("right", "r"), ["lang", "right"])
    scored = cuts.withColumn("score", F.expr(  # the products may pass 64 bits
        "(CAST(1000000 AS DECIMAL(7,0)) * CAST(a AS DECIMAL(15,0)) * CAST(a AS DECIMAL(15,0))) "
        "DIV (CAST(l AS DECIMAL(18,0)) * CAST(r AS DECIMAL(18,0)))"))
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("lowest"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = (lowest.select("lang", "phrase", "a", "lowest.l", "lowest.r", "lowest.score")
              .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))
    total = kept.where("phrase = ''").select("lang", F.col("count").alias("n"))
    return ranked.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two and three words in each language of the documents."""
    return collocations(table(spark, data_dir, "documents"))
