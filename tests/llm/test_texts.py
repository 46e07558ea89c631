"""Operators on documents, against the libraries they follow and brute force.  All texts are made up for the tests."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from rivulet.llm import decontamination, language_model, packing, quality, simhash, token_counts
from rivulet.llm.common import tokenizer_file
from rivulet.llm.components import components
from rivulet.llm.ngram_trie import EliasFano, Trie, codes_per_decade, probabilities

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "the of and a river stone Tree house, runs slowly. over under blue green old new it's 42 über Straße naïve".split()


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    plain = [prose(rng, rng.randrange(1, 80)) for _ in range(60)]
    odd = [None, "", " \n\t ", "one", "<|endoftext|>", "a<|endoftext|> b", "x  y  z　", "İ! é́.", "word " * 9000, plain[0], plain[0]]
    return plain + odd


@pytest.fixture(scope="module")
def docs(spark, texts):
    """All texts, one row repeated, one without an id, and columns whose names operators use themselves."""
    rows = [(i, t, "en", "s", 0) for i, t in enumerate(texts)] + [(3, texts[3], "en", "s", 0), (None, texts[5], "en", "s", 0)]
    return spark.createDataFrame(rows, DOCS).withColumns({"fp": F.lit("x"), "score": F.lit(1), "root": F.lit(2)}).repartition(3)


def test_token_counts_equal_the_library(docs, texts):
    spec = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_str(spec)
    got = {r.doc_id: r for r in token_counts.count_tokens(docs, spec).collect()}
    for i, text in enumerate(texts):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (got[i].n_tokens, got[i].n_bytes, got[i].over_limit) == (n, len((text or "").encode()), n > 1024)


def test_packing_is_gapless_and_tight(docs, texts):
    spec = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_str(spec)
    rows = packing.pack_documents(docs, spec, capacity=64).collect()
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        want = [(p, p * 64, len(ids[p * 64:][:64]), zlib.crc32(np.array(ids[p * 64:][:64], "<u4").tobytes()))
                for p in range(-(-len(ids) // 64))]
        got = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == i)
        assert got == (sorted(want * 2) if i == 3 else want)  # the repeated row is packed twice
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 64
    assert len(sequences) <= math.ceil(sum(r.length for r in rows) / 64) + 1


def test_near_duplicate_classes_equal_brute_force(spark, docs, texts):
    rng = random.Random(5)
    base = prose(rng, 400).split()
    near = []
    for _ in range(40):  # copies that differ in a few words each
        copy = list(base)
        copy[rng.randrange(400)] = "changed"
        near.append(" ".join(copy))
    frame = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(near)], "doc_id long, text string")
    rows = simhash.near_duplicate_classes(docs.select("doc_id", "text").unionByName(frame)).collect()
    assert len(rows) == len(texts) + 2 + len(near)
    prints = {int(r.fingerprint, 16) for r in rows}
    assert prints == {simhash.fingerprint(t) for t in [*texts, *near]}
    root = {p: p for p in prints}
    for _ in prints:  # spread the smallest value over links until nothing changes
        new = {p: min(root[q] for q in prints if (p ^ q).bit_count() <= 4) for p in prints}
        if new == root:
            break
        root = new
    smallest = {}
    for r in rows:
        if r.doc_id is not None:
            key = root[int(r.fingerprint, 16)]
            smallest[key] = min(r.doc_id, smallest.get(key, r.doc_id))
    assert all(r.component_id == smallest[root[int(r.fingerprint, 16)]] for r in rows)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.component_id for r in rows if (r.doc_id or 0) < 1000})


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 5])
def test_links_connect_all_that_are_near(spark, distance):
    rng = random.Random(distance)
    prints = {0, 2**64 - 1}
    for _ in range(6):  # made-up fingerprints around a few centres
        centre = rng.getrandbits(64)
        for _ in range(25):
            prints.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(distance + 2))))
    signed = {p - 2**64 if p >= 2**63 else p: p for p in prints}
    links = simhash.link(spark.createDataFrame([(s,) for s in signed], "fp long"), distance).collect()
    assert all(u != v for u, v in links)
    root = {p: p for p in prints}

    def top(p):
        while root[p] != p:
            p = root[p]
        return p

    for u, v in links:
        root[top(signed[u])] = top(signed[v])
    exact = {p: p for p in prints}
    while (new := {p: min(exact[q] for q in prints if (p ^ q).bit_count() <= distance) for p in prints}) != exact:
        exact = new
    assert len({(top(p), exact[p]) for p in prints}) == len({top(p) for p in prints}) == len(set(exact.values()))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 201), (201, 200)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "u long, v long")).collect()}
    assert got == {**{i: 0 for i in range(1, 51)}, **{i: 100 for i in range(101, 160)}, 201: 200}


def test_decontamination_equals_brute_force(spark):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(40)]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([3, 6, 12])))) for i in range(12)] + [(50, None), (51, "!?"), (None, "zz yy xx")]
    texts = [" ".join(rng.choices(words, k=30)) for _ in range(20)]
    texts += [f"Über, {texts[0]} -- {items[i][1].upper()}! {texts[1]} {items[i][1]}" for i in range(12)] + [None, "", "Zz-yy (xx)"]
    window = 5
    got = {r.doc_id: r for r in decontamination.find_benchmark(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string"), window).collect()}
    split = lambda t: decontamination.normal(t).decode().split()
    for d, text in enumerate(texts):
        own, hit, found = split(text), set(), set()
        for item, passage in items:
            parts = split(passage)
            for i in range(max(1, len(parts) - window + 1) if parts else 0):
                part = parts[i:i + window]
                for j in range(len(own) - len(part) + 1):
                    if own[j:j + len(part)] == part:
                        hit.update(range(j, j + len(part)))
                        found.add(item)
        assert (got[d].n_words, got[d].n_hit) == (len(own), len(hit))
        assert got[d].item_ids == sorted(str(i) for i in found if i is not None)
        assert sum(len(split(text[s.start:s.end])) for s in got[d].spans) == len(hit)


@pytest.mark.parametrize("held, rounds", [(10**6, 1), (1, 6)])
def test_large_benchmark_is_scanned_in_blocks(spark, monkeypatch, held, rounds):
    rng = random.Random(5)
    items = [(str(i), prose(rng, 15)) for i in range(12)]
    bench = spark.createDataFrame(items, "item_id string, text string")
    texts = [f"{prose(rng, 30)} {items[i][1]} {items[-1 - i][1]}" for i in range(8)] + [None, "", prose(rng, 9)]
    frames = [pd.DataFrame({"text": texts[i:i + 2]}) for i in range(0, 10, 2)]
    whole = [found for _, found in decontamination.BenchmarkScan(bench).batches(iter(frames))]
    built, build = [], decontamination.automaton
    monkeypatch.setattr(decontamination, "automaton", lambda *a: built.append(1) or build(*a))
    scan = decontamination.BenchmarkScan(bench, block_chars=200, held_chars=held)
    assert [found for _, found in scan.batches(iter(frames))] == whole and whole[0][0][1] > 25
    assert len(scan.blocks) > 2 and len(built) <= rounds * len(scan.blocks)


def test_language_model_scores(docs, texts):
    rows = language_model.score_texts(docs).collect()
    assert len(rows) == len(texts) + 2
    words = lambda t: [*(t or "").encode().translate(bytes(range(256)).lower()).split(), None]
    ids = [*range(len(texts)), 3, None]
    every = [*texts, texts[3], texts[5]]
    held = [i is not None and zlib.crc32(str(i).encode()) % 5 == 1 for i in ids]
    counts = Counter(w for t, h in zip(every, held) if not h for w in words(t))
    total, distinct = sum(counts.values()), len(counts)
    for r in rows:
        own = words(texts[5] if r.doc_id is None else texts[r.doc_id])
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert abs(r.base_score - base) < 1e-6 and r.score < 0
    learnt = [r for r in rows if not r.held_out]
    assert sum(r.score for r in learnt) > sum(r.base_score for r in learnt)


def test_scores_equal_a_plain_trigram_model(spark):
    """Up to the rounding of the codes."""
    rng = random.Random(12)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choices(vocabulary, [1 / (i + 1) for i in range(300)], k=rng.randrange(0, 60))) for _ in range(400)]
    texts += ["one two " * 500, *texts[:40], "never seen words"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    rows = {r.doc_id: r for r in language_model.score_texts(frame).collect()}
    one, two, three = Counter(), Counter(), Counter()
    sequence = lambda text: ["^", "^", *text.split(), "$"]
    for i, text in enumerate(texts):
        if not rows[i].held_out:
            words = sequence(text)
            one.update(words[2:])
            two.update(zip(words[1:], words[2:]))
            three.update(zip(words, words[1:], words[2:]))
    total, distinct = sum(one.values()), len(one)

    def after(grams):
        totals, followers = Counter(), Counter()
        for gram, n in grams.items():
            totals[gram[:-1]] += n
            followers[gram[:-1]] += 1
        return totals, followers

    (pair_totals, pair_followers), (triple_totals, triple_followers) = after(two), after(three)
    discount = language_model.DISCOUNT
    for i, text in enumerate(texts):
        words, score = sequence(text), 0
        for u, v, w in zip(words, words[1:], words[2:]):
            p = (one[w] + 0.5) / (total + 0.5 * (distinct + 1))
            if (n := pair_totals[v,]) > 1:
                p = max(0, two[v, w] - discount) / n + discount * pair_followers[v,] / n * p
            if (n := triple_totals[u, v]) > 1:
                p = max(0, three[u, v, w] - discount) / n + discount * triple_followers[u, v] / n * p
            score += math.log10(p)
        assert abs(rows[i].score - score) < 0.035 * rows[i].n_tokens


def test_probabilities_after_each_context_sum_to_one(tmp_path):
    """Those of the words seen there and what is left to others, up to how finely codes tell probabilities apart."""
    rng = np.random.default_rng(6)
    contexts = np.sort(rng.choice(rng.integers(0, 2 ** 63, 30), 2000)).astype(np.uint64)
    words = rng.integers(0, 50, 2000).astype(np.uint32)
    known, place, sizes = np.unique(contexts, return_inverse=True, return_counts=True)
    trie = Trie(contexts, words, np.ones(2000), sizes[place], 0.8, 32, str(tmp_path))
    asked = np.tile(np.arange(51, dtype=np.uint32), len(known))  # word 50 is never seen
    left, codes = trie.look_up(known, np.full(len(known), 51), asked)
    seen = probabilities(32)[codes].reshape(-1, 51)
    assert np.allclose(probabilities(32)[left] + seen.sum(axis=1), 1, atol=0.04) and (seen[:, 50] == 0).all()


@pytest.mark.parametrize("total", [10, 10 ** 7, 10 ** 9, 10 ** 12])
def test_rare_pairs_after_frequent_words_keep_their_probability(tmp_path, total):
    per_decade = codes_per_decade(0.2 / total)
    context, word = np.array([7], np.uint64), np.array([3], np.uint32)
    _, codes = Trie(context, word, np.ones(1), np.array([total]), 0.8, per_decade, str(tmp_path)).look_up(context, np.ones(1, int), word)
    assert abs(probabilities(per_decade)[codes[0]] / (0.2 / total) - 1) < 0.07


@pytest.mark.parametrize("n,top", [(1, 5), (1000, 10 ** 6), (3000, 3001), (5000, 2 ** 63)])
def test_elias_fano_finds_exactly_its_values(tmp_path, n, top):
    rng = np.random.default_rng(n)
    values = np.unique(rng.integers(0, top, n).astype(np.uint64))
    asked = np.concatenate([values, rng.integers(0, top, 500).astype(np.uint64), np.array([0, 2 ** 64 - 1], np.uint64)])
    places = {int(v): i for i, v in enumerate(values)}
    sequence = EliasFano(values, str(tmp_path), "x")
    assert sequence.find(asked).tolist() == [places.get(int(v), -1) for v in asked]
    assert sequence.at(np.arange(len(values))).tolist() == values.tolist()


def test_pointers_bound_the_successors_of_each_context(tmp_path):
    contexts = np.repeat(np.array([5, 8, 9], np.uint64), [3, 1, 4])
    trie = Trie(contexts, np.arange(8, dtype=np.uint32), np.ones(8), np.full(8, 4), 0.8, 32, str(tmp_path))
    assert trie.pointers.at(np.arange(4)).tolist() == [0, 3, 4, 8]
    keys = trie.words.at(np.arange(8))
    assert trie.words.find(keys, np.full(8, 3), np.full(8, 4)).tolist() == [-1, -1, -1, 3, -1, -1, -1, -1]


def test_quality_on_held_out_documents(spark):
    rng = random.Random(1)
    rows, labels = [], []
    for i in range(600):
        good = i % 4 > 0
        text = prose(rng, rng.randrange(5, 200))
        rows.append((i, text if good else " ".join(w.upper() + "!!" for w in text.split()) if i % 8 else "spam " * rng.randrange(5, 90)))
        labels.append((i, int(good)))
    docs = spark.createDataFrame([*rows, (1000, None), (1001, "")], "doc_id long, text string")
    marks = spark.createDataFrame([*labels, (5000, 1), (3, None)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.classify(docs, marks).collect()}
    held = [i for i, _ in labels if got[i].held_out]
    assert len(got) == 602 and len(held) > 100
    assert np.mean([got[i].predicted == labels[i][1] for i in held]) > 0.95
    assert got[1000].score == got[1001].score and 0 <= got[1000].score <= 1
    assert {r.score for r in quality.classify(docs, marks.where("quality = 1")).collect()} == {1.0}
    assert {r.score for r in quality.classify(docs, marks.limit(0)).collect()} == {0.5}


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json")), quality.classify(docs, labels),
                   packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json")), simhash.near_duplicate_classes(docs),
                   simhash.drop_near_duplicates(docs), decontamination.find_benchmark(docs, items), language_model.score_texts(docs)):
        assert result.collect() == []


def test_pipeline_keeps_columns_and_its_decisions_take_effect(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd)
        assert kept.columns == docs.columns and 0.5 * before < kept.count() < before
    packed = corpus_pipeline.run(spark, odd)
    assert packed.select("doc_id").distinct().count() < before


def test_report_of_what_each_stage_drops(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    want, left = {}, docs
    for i, (_, stage) in enumerate([("", lambda _, d, __: d), *corpus_pipeline.STAGES[:-1]]):
        left = stage(spark, left, odd)
        for r in left.select("source", "lang").collect():
            want.setdefault(tuple(r), [0] * 4)[i] += 1
    report = corpus_pipeline.quality_report(spark, odd).collect()
    assert [r.kept_share for r in report] == sorted(r.kept_share for r in report)
    assert {tuple(r[:7]) for r in report} == {(*k, a, a - b, b - c, c - d, d) for k, (a, b, c, d) in want.items()}


def test_pipeline_on_odd_and_no_rows(spark, tmp_path, texts):
    rows = [(i, t, "en", None, 0) for i, t in enumerate(texts)] + [(None, None, None, None, None), (3, texts[3], "en", None, 0)]
    frames = {
        "documents": spark.createDataFrame(rows, DOCS), "labels": spark.createDataFrame([(1, 1)], "doc_id long, quality int"),
        "benchmark": spark.createDataFrame([(1, None), (2, "")], "item_id long, text string")}
    for folder, most in (("odd", 1000), ("none", 0)):
        for name, frame in frames.items():
            frame.limit(most).write.parquet(f"{tmp_path}/{folder}/{name}.parquet")
    # nothing is bad or leaked here, so the pipeline drops the near-duplicates alone
    kept = {r.component_id for r in simhash.near_duplicate_classes(frames["documents"]).collect()}
    assert {r.doc_id for r in corpus_pipeline.run(spark, f"{tmp_path}/odd").collect()} == kept
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").collect() == []
    assert corpus_pipeline.quality_report(spark, f"{tmp_path}/none").collect() == []


def test_large_ids_stay_exact_beside_a_null(spark):
    big = [2**53 + 1, 2**62 + 3, None, 7]
    frame = spark.createDataFrame([(i, f"some text number {i}") for i in big], "doc_id long, text string").coalesce(1)
    labels = spark.createDataFrame([(7, 1), (2**53 + 1, 0)], "doc_id long, quality int")
    bench = spark.createDataFrame([(1, "some text number 7")], "item_id long, text string")
    results = [
        language_model.score_texts(frame), packing.pack_documents(frame, tokenizer_file("word_bpe_49k.json")),
        simhash.near_duplicate_classes(frame), token_counts.count_tokens(frame, tokenizer_file("byte_bpe_50k.json")),
        quality.classify(frame, labels), decontamination.find_benchmark(frame, bench)]
    for found in results:
        assert {r.doc_id for r in found.collect()} == set(big)
    held = {r.doc_id: r.held_out for r in results[0].collect()}
    assert held == {i: i is not None and zlib.crc32(str(i).encode()) % 5 == 1 for i in big}


def test_crowded_range_of_fingerprints_is_linked_in_small_parts(monkeypatch):
    rng = np.random.default_rng(4)
    bit = lambda: np.uint64(1) << rng.integers(0, 50, 400, dtype=np.uint64)
    base = rng.integers(0, 2**50, 400, dtype=np.uint64)  # all begin with the same 14 bits
    fps = np.unique(np.concatenate([base, base ^ bit() ^ bit(), base ^ bit() ^ bit() ^ bit()]))
    monkeypatch.setattr(simhash, "VARIANTS_AT_ONCE", 20_000)
    parts = list(simhash._parts(fps, 0, 56, 2))
    assert all(sum(len(simhash._flips(width, 2)[n]) for n in np.bitwise_count((own >> np.uint64(width)) ^ np.uint64(start)))
               <= 20_000 for own, start, width in parts)
    got = simhash._joined([simhash._links(*part, 2, 4) for part in parts])
    a, b = np.nonzero(np.triu(np.bitwise_count(fps[:, None] ^ fps) <= 4, 1))
    nodes, roots = simhash.local_roots(fps[a].astype(np.int64), fps[b].astype(np.int64))
    assert dict(zip(*got)) == {n: r for n, r in zip(nodes, roots) if n != r}
