"""Near-duplicate documents by SimHash and meet-in-the-middle ball hashing.

Two fingerprints at most 2r bits apart have a value in common that is at most
r bits from either.  So every distinct fingerprint emits all values within r
bits, its variants; the variants are dealt out by their leading bits, and
fingerprints that meet on one are compared and linked.  A fingerprint travels
once to each range of variants it reaches, and the task of that range writes
the variants out, instead of shuffling thousands of rows per fingerprint.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import lower_words, remembered, stored, table
from rivulet.llm.components import components

BITS = 64
SEED = 42
# Variants that a task writes out and sorts at a time, which takes about 100 bytes each.
VARIANTS_AT_ONCE = 1_000_000


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """SimHash over the XXH64 of every run of ``shingle`` words: a bit is 1 if over half the hashes have it.

    A shorter text is one run; a text without words has fingerprint 0.
    """
    words = lower_words(text)
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs), "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65536):
        part = hashes[at:at + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, shingle: int = 4, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns of ``docs`` and fp, the fingerprint of ``text`` as a signed long."""
    @F.pandas_udf("long")
    def fp(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).astype(np.int64))

    return docs.select(*keep, fp("text").alias("fp"))


def masks(low: int, high: int, most: int) -> list[int]:
    """All numbers whose set bits lie in [low, high) and are at most ``most``."""
    return [sum(1 << b for b in bits) for n in range(most + 1) for bits in combinations(range(low, high), n)]


def local_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of the links (a[i], b[i]) and the smallest node each is connected to."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[:len(a)], at[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for side in (a, b):
            np.minimum.at(new, side, low)
            np.minimum.at(new, root[side], low)
        new = new[new]
        if (new == root).all():
            return nodes, nodes[root]
        root = new


def _flips(width: int, radius: int) -> list[np.ndarray]:
    """By the bits already changed before the last ``width`` bits: all changes of these that stay within ``radius``."""
    return remembered(f"simhash flips {width} {radius}",
                      lambda: [np.array(masks(0, width, radius - n), np.uint64) for n in range(radius + 1)])


def _parts(fps: np.ndarray, start: int, width: int, radius: int) -> Iterator[tuple[np.ndarray, int, int]]:
    """Halve the range of variants that begin with ``start``, before their last ``width`` bits, until each part is small.

    Gives for each part the fingerprints that reach it, its start and its width.
    """
    left = [(fps, start, width)]
    while left:
        fps, start, width = left.pop()
        changed = np.bincount(np.bitwise_count((fps >> np.uint64(width)) ^ np.uint64(start)), minlength=radius + 1)
        if width and sum(n * len(flip) for n, flip in zip(changed.tolist(), _flips(width, radius))) > VARIANTS_AT_ONCE:
            for half in (2 * start, 2 * start + 1):
                near = np.bitwise_count((fps >> np.uint64(width - 1)) ^ np.uint64(half)) <= radius
                left.append((fps[near], half, width - 1))
        elif len(fps):
            yield fps, start, width


def _links(fps: np.ndarray, start: int, width: int, radius: int, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Nodes and roots of ``fps`` that meet on a variant beginning with ``start`` and are near enough."""
    changed = np.bitwise_count((fps >> np.uint64(width)) ^ np.uint64(start))
    variants, owners = [], []
    for n, flip in enumerate(_flips(width, radius)):
        own = fps[changed == n]
        # three more bits hold how far the variant is from its owner, so that the nearest owner comes first
        variant = (own[:, None] ^ flip) & np.uint64((1 << width) - 1)
        variants.append((variant << np.uint64(3) | (np.bitwise_count(flip) + np.uint64(n))).ravel())
        owners.append(np.repeat(own, len(flip)))
    variant, owner = np.concatenate(variants), np.concatenate(owners)
    order = np.argsort(variant)
    variant, owner = variant[order] >> np.uint64(3), owner[order]
    same = np.flatnonzero(variant[1:] == variant[:-1]) + 1
    # all that meet on a variant are linked to its nearest owner.  Two fingerprints that are near
    # enough share a variant in the inner half of one; its nearest owner is near enough to both
    first = np.flatnonzero(np.concatenate([[True], variant[1:] != variant[:-1]]))
    a, b = owner[first[np.searchsorted(first, same, "right") - 1]], owner[same]
    near = np.bitwise_count(a ^ b) <= distance
    return _joined([(a[near].astype(np.int64), b[near].astype(np.int64))])


def _joined(links: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """One link to its root for every node of ``links`` that is not a root itself."""
    nodes, roots = local_roots(*map(np.concatenate, zip(*links)))
    return nodes[nodes != roots], roots[nodes != roots]


def link(fingerprints: DataFrame, distance: int = 4, prefix_bits: int | None = None) -> DataFrame:
    """Links (u, v) that connect all distinct values of ``fp`` at most ``distance`` bits apart, directly or by steps.

    ``prefix_bits`` (3 or more) leading bits make the ranges of variants.  By
    default there are as many as keep a range at about four million variants.
    """
    radius = (distance + 1) // 2
    if prefix_bits is None:
        ball = sum(math.comb(BITS, n) for n in range(radius + 1))
        prefix_bits = min(24, max(8, math.ceil(math.log2(max(1, fingerprints.count()) * ball / 4e6))))
    low = BITS - prefix_bits
    top = F.shiftrightunsigned("fp", low)
    reach = F.array(*[F.lit(m) for m in masks(0, prefix_bits, radius)])
    sent = fingerprints.select("fp", F.explode(reach).alias("flip")).select("fp", top.bitwiseXOR(F.col("flip")).alias("range"))

    def meet(group: pd.DataFrame) -> pd.DataFrame:
        links, size = [], 0
        for fps, start, width in _parts(group.fp.to_numpy().astype(np.uint64), int(group["range"].iloc[0]), low, radius):
            links.append(_links(fps, start, width, radius, distance))
            size += len(links[-1][0])
            if size > VARIANTS_AT_ONCE:
                links = [_joined(links)]
                size = len(links[0][0])
        nodes, roots = _joined(links)
        return pd.DataFrame({"u": nodes, "v": roots})

    return sent.groupBy("range").applyInPandas(meet, "u long, v long")


def near_duplicates(fingerprints: DataFrame, distance: int = 4) -> DataFrame:
    """Class of every distinct value of ``fp``: fp and root, the same for all that links connect."""
    distinct = stored(fingerprints.select("fp").distinct(), "simhash", "distinct")
    roots = components(link(distinct, distance), "simhash")
    classes = distinct.join(roots, F.col("fp") == F.col("node"), "left").select("fp", F.coalesce("root", "fp").alias("root"))
    return stored(classes, "simhash", "classes")


def near_duplicate_classes(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): fingerprint (hexadecimal) and component_id, its class's smallest doc_id.

    Null, empty and wordless texts have fingerprint 0 and are linked like any
    other.  Repeated rows each get a row; a null doc_id is never a class's
    smallest unless the class has no other.  Other columns are ignored.
    """
    fps = stored(with_fingerprint(docs, shingle), "simhash", "fingerprints")
    smallest = fps.groupBy("fp").agg(F.min("doc_id").alias("doc_id"))
    classes = near_duplicates(fps, distance)
    # read from files, so that Spark can split the class that holds much of the corpus when it is joined
    named = stored(classes.join(smallest, "fp").groupBy("root").agg(F.min("doc_id").alias("component_id")), "simhash", "names")
    return (fps.join(classes.join(named, "root").select("fp", "component_id"), "fp")
            .select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` with one row of each near-duplicate class: that of the smallest doc_id, all columns kept.

    Rows equal in doc_id and text count as one row; a null doc_id comes last in its class.
    """
    key = F.xxhash64("text").alias("_text_hash_")
    fps = stored(with_fingerprint(docs.withColumn("_text_hash_", key), shingle, ("doc_id", "_text_hash_")), "simhash", "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "_text_hash_")).alias("first")
    classes = near_duplicates(fps, distance)
    kept = (fps.groupBy("fp").agg(first).join(classes, "fp").groupBy("root").agg(F.min("first").alias("first"))
            .select(F.col("first.doc_id").alias("_kept_id_"), F.col("first._text_hash_").alias("_kept_text_hash_")))
    rows = docs.withColumn("_text_hash_", key)
    return (rows.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept_id_")) & (F.col("_text_hash_") == F.col("_kept_text_hash_")), "left_semi")
            .dropDuplicates(["doc_id", "_text_hash_"]).select(*[docs[c] for c in docs.columns]))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document: four-word shingles, at most four differing bits."""
    return near_duplicate_classes(table(spark, data_dir, "documents"))
