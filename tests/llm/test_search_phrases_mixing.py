"""Lexical search, collocations and source mixing against brute force.  All texts are made up for the tests."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rivulet.llm import collocations, lexical_search, mixing
from rivulet.llm.words import byte_set, split_words

DOCS = "doc_id long, text string, lang string, source string"
WORDS = "the the the of of and a river Stone tree's house, runs slowly. over; under blue42 old new über Straße 東京 ©".split()


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    texts = [" ".join(rng.choice(WORDS) for _ in range(rng.randrange(1, 120))) for _ in range(150)]
    odd = [None, "", " \t\n", "...", "one", "the " * 30_000, texts[0], texts[0], "a\tb\x0bc\x00d", "é \U0001F600"]
    out = [(i, t, rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "S3", "ü", None])) for i, t in enumerate(texts + odd)]
    return [*out, out[5], out[5], (None, texts[3], "en", "s1"), (None, texts[4], None, None), (2**53 + 1, texts[6], "en", "s1")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    frame = spark.createDataFrame(rows, DOCS)
    return frame.withColumns({c: F.lit("x") for c in ("score", "rank", "size", "count", "id", "term")}).repartition(3)


def test_words_of_a_column():
    texts = pa.array(["ab, Cd", None, "", "e", "f  g", ",", "h"])
    for part in (texts, texts[3:], texts[:0]):
        words = split_words(part, byte_set(0x20), byte_set(*b","))
        got = [[words.values[i].as_py() for i in words.ids[a:b]] for a, b in zip(words.first, words.first[1:])]
        assert got == [re.findall("[^ ,]+", lower(t)) for t in part.to_pylist()]
    words = split_words(texts, byte_set(0x20), byte_set(*b","))
    assert [a == b for a, b in zip(words.piece, words.piece[1:])] == [False, False, False, True, False]


def test_search_equals_scoring_every_document(spark, docs, rows, tmp_path):
    queries = ["the river Stone", "über the the slowly", "absent words only", None, "", "blue42 東京 of and a", "STONE old new runs house"]
    asked = spark.createDataFrame([*enumerate(queries), (None, "tree")], "item_id long, text string").withColumn("doc_id", F.lit(1))
    lexical_search.index_documents(docs).write.parquet(str(tmp_path / "index"))
    found = defaultdict(list)
    for r in lexical_search.search(spark.read.parquet(str(tmp_path / "index")), asked, k=7).orderBy("item_id", "rank").collect():
        assert r.rank == len(found[r.item_id]) + 1
        found[r.item_id].append((r.score, r.doc_id))

    terms = [re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(t)) for _, t, _, _ in rows]
    n, total = sum(map(bool, terms)), sum(map(len, terms))
    df = Counter(w for t in terms for w in set(t))
    for item, query in [*enumerate(queries), (None, "tree")]:
        want = []
        for (doc, *_), words in zip(rows, terms):
            tf, m = Counter(words), 75 + 25 * len(words) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * tf[w] // (1000 * tf[w] + 12 * m))
                        for w in re.findall(r"\w+", lower(query)) if tf[w])
            want.append((-score, doc is None, doc))
        assert found[item] == [(-s, doc) for s, _, doc in sorted(want)[:7] if s]


def test_no_task_holds_many_rows_of_an_index(spark, sf001, monkeypatch):
    indexes = []
    monkeypatch.setattr(lexical_search, "search", lambda index, *_, **__: indexes.append(index))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)  # many index rows from few documents
    try:
        lexical_search.search_documents(spark, sf001)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    rows = [r["count"] for r in indexes[0].groupBy(F.input_file_name()).count().collect()]
    assert sum(rows) >= 20 and max(rows) <= 4


def test_accumulators_stop_without_changing_the_best():
    rng = np.random.default_rng(2)
    for _ in range(200):
        steps = []
        for _ in range(rng.integers(1, 8)):
            held = np.flatnonzero(rng.random(60) < rng.random())
            gain = rng.integers(1, 5, len(held))
            steps.append((held, gain, int(gain.max(initial=0)), int(rng.integers(1, 50))))
        full = np.zeros(60, int)
        for held, gain, _, w in steps:
            full[held] += w * gain
        ids = np.arange(60)
        best = lexical_search._first(5, lexical_search._score(steps, 60, 5, np.zeros(0)), ids)
        want = lexical_search._first(5, full, ids)
        assert [(s, i) for s, i in zip(*best) if s] == [(s, i) for s, i in zip(*want) if s]


@pytest.mark.parametrize("words,least,share,top", [(3, 10, 50, 2000), (4, 2, 30, 40)])
def test_collocations_equal_brute_force(docs, rows, words, least, share, top):
    total, count = Counter(), defaultdict(Counter)
    for _, text, lang, _ in rows:
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lower(text)):
            found = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(found)
            for k in range(1, words + 1):
                count[lang or "und"].update(zip(*[found[i:] for i in range(k)]))
    want = []
    for lang, n in count.items():
        around = Counter()
        for phrase, a in n.items():
            for k in range(2, len(phrase)):
                for i in range(len(phrase) - k + 1):
                    around[phrase[i:i + k]] = max(around[phrase[i:i + k]], a if a >= least else 0)
        ranked = []
        for phrase, a in n.items():
            if len(phrase) > 1 and a >= least and not (around[phrase] and 100 * around[phrase] >= share * a):
                score, _, left, right = min((1_000_000 * a * a // (n[phrase[:k]] * n[phrase[k:]]), k, n[phrase[:k]], n[phrase[k:]])
                                            for k in range(1, len(phrase)))
                ranked.append((-score, -a, " ".join(phrase).encode(), left, right))
        want += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -s)
                 for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:top])]
    got = collocations.collocations(docs, words, least, share, top)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_targets_are_shared_by_weight_and_capped(spark):
    sizes = {"b": 1000, "a": 10, "C": 500, None: 40, "é": 0}  # in code-point order C, a, b, é, null
    frame = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(frame).collect()}
    # weights 1, 2, 3, 1, 2: a and null stop at three times their size
    rest = 1550 - 30 - 120
    assert got == pytest.approx({"a": 30, None: 120, "é": 0, "C": rest / 4, "b": rest * 3 / 4})


def test_mix_meets_targets_whatever_the_partitions(docs, rows):
    got = [tuple(r) for r in mixing.mix_sources(docs).collect()]
    again = [tuple(r) for r in mixing.mix_sources(docs.repartition(7)).collect()]
    assert Counter(got) == Counter(again)
    size = {i: len(re.findall(r"[^\x20\x09-\x0d]+", t or "")) for i, t, _, _ in rows if i is not None}
    assert Counter(r[0] for r in got) == Counter(r[0] for r in rows)
    taken, most = Counter(), defaultdict(int)
    for doc, source, n, whole, target, copies, words in got:
        assert (doc is None or n == size[doc]) and 0 <= copies <= 3 and words == n * copies
        taken[source, target] += words
        most[source, target] = max(most[source, target], n)
    assert all(abs(words - target) <= most[source, target] / 2 for (source, target), words in taken.items())


def test_rounding_keeps_words_and_is_fair():
    rng = random.Random(4)
    size, copies = [rng.randrange(1, 300) for _ in range(40)], Counter()
    for trial in range(2000):
        table = pa.table({"doc_id": range(40), "source": ["s"] * 40, "size": size, "copies": pa.array([0] * 40, pa.int32()),
                          "part": [0.3] * 40, "key": range(40), "block": [0] * 40})
        done = mixing._round_block(trial, False)(table).to_pylist()
        assert sum(r["part"] > 0 for r in done) <= 1
        assert sum(r["size"] * (r["copies"] + r["part"]) for r in done) == pytest.approx(0.3 * sum(size))
        for r in done:
            copies[r["doc_id"]] += r["copies"] + r["part"]
    assert all(abs(n / 2000 - 0.3) < 0.06 for n in copies.values())


def test_empty_tables(spark, docs, tmp_path):
    none = docs.where("false")
    assert mixing.mix_sources(none).count() == 0 and collocations.collocations(none).count() == 0
    lexical_search.index_documents(none).write.parquet(str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))
    asked = spark.createDataFrame([(1, "the")], "item_id long, text string")
    assert lexical_search.search(index, asked).count() == 0
    assert lexical_search.search(index, asked.where("false")).count() == 0
