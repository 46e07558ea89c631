"""Page extraction, URL reputation, chat formatting and nearest neighbours.  All inputs are made up for the tests."""

import itertools
import random
import time
from collections import Counter

import numpy as np
import pytest

from rivulet.llm import chat, extraction, neighbours, url_reputation

PROSE = "This sentence of the story is long enough to look like prose, and has a comma & more words in it."
ARTICLE = ("<html><head><title>T</title><script>var x = '</p>';</script></head><body><nav><ul><li><a href='/'>Home</a></li></ul></nav>"
           f"<div class='ad'>Buy now.</div><article><h1>Head</h1><p>{PROSE}<br>More\n text&nbsp;&lt;here&gt;.<p><b>Bo</b>ld</article>"
           "<footer>&copy; us</footer>")


def test_extraction_from_pages_with_and_without_an_article(spark):
    text = f"{PROSE}"
    pages = {
        1: (ARTICLE, f"Head {text} More text <here>. Bold"),
        2: (f"<body><header>Top</header><article><p>{PROSE}</p><aside><p>{PROSE}</p></aside>"
            f"<section class='comments'><p>{PROSE}</p></section><form><label>Mail</label></form></article></body>", text),
        3: (f"<body><div class='cookie-notice'><p>{PROSE}</p></div><main><p>{PROSE}</p><ul><li>One</li><li>Two</li></ul></main></body>",
            f"{text} One Two"),
        4: (None, ""), 5: ("", ""), 6: ("<p 'x>a<b", ""), 7: ("<nav>Menu</nav>", ""),
    }
    rows = [(i, "u", page) for i, (page, _) in pages.items()] + [(100 + i, "u", ARTICLE) for i in range(30)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r for r in extraction.extract_text(frame, extraction.learn(frame)).collect()}
    assert {i: got[i].text for i in pages} == {i: want for i, (_, want) in pages.items()}
    assert all(r.n_chars == len(r.text) for r in got.values())


@pytest.mark.parametrize("page, want", [
    (f"<body><nav>Menu</nav><article><h1 class='title'>Head</h1><p>{PROSE}</p></article>", f"Head {PROSE}"),
    (f"<body><article><div class='title'>Head</div><p>{PROSE}</p><p class='notice'>{PROSE}</p></article>", f"Head {PROSE} {PROSE}"),
    (f"<body><article><p>{PROSE}</p><h2 id='related-comments'>Head</h2><p>{PROSE}</p></article>", f"{PROSE} Head {PROSE}"),
    (f"<body class='has-sidebar'><header><p>Site</p></header><article class='post has-comments'><header class='entry-header'>"
     f"<h1>Head</h1></header><p>{PROSE}</p><div class='share'><p>Share it</p></div></article>", f"Head {PROSE}"),
    (f"<body><main><h1>Head</h1><p>{PROSE}</p><div id='comments'><article class='comment'><p>{PROSE}</p></article></div></main>",
     f"Head {PROSE}"),
    (f"<body><form action='/'><nav>Menu</nav><div class='content'><h1>Head</h1><p>{PROSE}</p></div><footer>Us</footer></form>", f"Head {PROSE}"),
    (f"<body><article><p>{PROSE}</p><p>So <math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>x = 1</annotation></math>.</p></article>",
     f"{PROSE} So x=1."),
    (f"<body><article><p>{PROSE}</p><!-- never ended <p>{PROSE}</p>", PROSE),
    (f"<body><div id='header'><p>Site</p></div><div class='post'><h1 class='title'>Head</h1><p>{PROSE}</p></div>", f"Head {PROSE}"),
])
def test_names_of_headlines_and_parts(page, want):
    seen = Counter()
    for labelled in [ARTICLE] * 30:
        seen.update(extraction.observe(labelled))
    assert extraction.TreeModel(seen).extract(page) == want


@pytest.mark.parametrize("part", ["<p class='", '<p class="', "<div>", "<div></b></p>", "<!--", "<a", "<p class='x>\"", "<header>", "<script>"])
def test_long_broken_pages_take_little_time(part):
    began = time.process_time()
    extraction.parse(part * (1_000_000 // len(part)))
    extraction.parse(part * (1_000_000 // len(part)) + "<p>")
    assert time.process_time() - began < 20


def test_beliefs_equal_enumeration():
    model = extraction.TreeModel({("x", 0): 5, ("x", 1): 2, ("y", 2): 3, ("", 0): 9, ("", 1): 7, ("", 2): 4, ("0>", 1): 3, ("2>", 1): 6})
    nodes = [extraction.Node("div", parent, names) for parent, names in [(-1, []), (0, ["x"]), (0, ["y"]), (2, ["x"]), (2, []), (4, ["y", "x"])]]
    total, content = 0, [0.0] * len(nodes)
    for kinds in itertools.product(range(3), repeat=len(nodes)):
        weight = (0.1, 0.01, 1)[kinds[0]]
        for node, kind in zip(nodes, kinds):
            weight *= model.passed[kinds[node.parent]][kind] if node.parent >= 0 else 1
            for feature in extraction.features(node):
                weight *= model.looks.get(feature, (1, 1, 1))[kind]
        total += weight
        for i, kind in enumerate(kinds):
            content[i] += weight * (kind == 1)
    assert model.content(nodes) == pytest.approx([c / total for c in content])


def test_rules_and_reputation(spark):
    urls = {
        "https://WWW.Example.org/es/1": ("www.example.org", "example.org/es/", "block"),
        "http://example.org/en/12?x": ("example.org", "example.org/en/1", "block"),
        "http://badexample.org/es/": ("badexample.org", "org/", "allow"),
        "http://a.org": ("a.org", None, "allow"),
        "https://shop.com/fr/#top": ("shop.com", "com/fr/", "allow"),
        "https://shop.com/de/": ("shop.com", "com/de/", "block"),
        "no host": ("", None, "allow"), None: ("", None, "allow"),
    }
    rows = list(enumerate(urls)) + [(100 + i, f"http://bad.example.net/{i}") for i in range(80)]
    rows += [(300 + i, f"http://good{i % 9}.example.com/{i}") for i in range(200)]
    outcomes = [(100 + i, 0) for i in range(80)] + [(300 + i, 1) for i in range(200)] + [(300, 1), (9999, 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    judged = url_reputation.judge_urls(pages, spark.createDataFrame(outcomes, "page_id long, good int"), url_reputation.RULES)
    got = {r.page_id: r for r in judged.collect()}
    assert len(got) == len(rows)
    for i, want in enumerate(urls.values()):
        assert (got[i].host, got[i].rule, got[i].verdict) == want
    assert {got[100 + i].verdict for i in range(80)} == {"block"} and {got[300 + i].verdict for i in range(200)} == {"allow"}
    nothing = url_reputation.judge_urls(pages, spark.createDataFrame([], "page_id long, good int"), [])
    assert {r.verdict for r in nothing.collect()} == {"allow"}
    none = spark.createDataFrame([], "page_id long, url string")
    assert url_reputation.judge_urls(none, spark.createDataFrame([], "page_id long, good int"), []).collect() == []


def test_reputation_equals_recomputed_posteriors(spark):
    rng = random.Random(8)
    hosts = [f"{h}.site{d}.{s}" for s in ("net", "com", "co.uk") for d in range(4) for h in ("a", "b")]
    good = {h: rng.random() for h in hosts}
    pages = [(i, f"http://{rng.choice(hosts)}/{i}") for i in range(900)]
    outcomes = {i: int(rng.random() < good[url.split("/")[2]]) for i, url in pages if i % 3}
    counts = {h: [0, 0] for h in hosts}
    for i, url in pages:
        if i in outcomes:
            counts[url.split("/")[2]][0] += outcomes[i]
            counts[url.split("/")[2]][1] += 1
    start = (sum(g for g, _ in counts.values()) + 1) / (len(outcomes) + 2)
    above = dict.fromkeys(hosts, start)
    for level in (lambda h: h.split(".", 2)[2], lambda h: h.split(".", 1)[1], lambda h: h):
        groups = {}
        for h, (g, n) in counts.items():
            group = groups.setdefault(level(h), [0, 0, above[h]])
            group[0], group[1] = group[0] + g, group[1] + n
        seen = [(g, n, p) for g, n, p in groups.values() if n]
        excess = (sum((g - n * p) ** 2 / n - p * (1 - p) for g, n, p in seen)) / sum((n - 1) * p * (1 - p) for _, n, p in seen)
        strength = min(1000, max(2, 1 / excess - 1)) if excess > 0 else 1000
        above = {h: (g + strength * p) / (n + strength) for h in hosts for g, n, p in [groups[level(h)]]}
    judged = url_reputation.judge_urls(spark.createDataFrame(pages, "page_id long, url string"),
                                       spark.createDataFrame(list(outcomes.items()), "page_id long, good int"), [])
    got = {r.host: r.reputation for r in judged.collect()}
    assert got == pytest.approx({h: above[h] for h in got}) and len(got) == len(hosts)


def test_conversations_read_back_exactly(spark):
    rng = random.Random(4)
    parts = ["<|im_end|>", "<|im_start|>", "<|im_sep|>", "<|nl|>", "<\\|", "<\\\\|", "\n", "user", " ", "<", "|", "\\", "$1", "é"]
    rows = [(c, t, rng.choice(["user", "assistant", "assistant", "sys\ntem", None]),
             rng.choice([None, "".join(rng.choices(parts, k=rng.randrange(8)))])) for c in range(40) for t in range(rng.randrange(1, 7))]
    rows += [rows[0], (50, None, "user", "a"), (None, 1, "assistant", "b")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumnRenamed("x", "turns")
    formatted = chat.format_conversations(frame.repartition(3))
    assert all(r.formatted == "".join(s.text for s in r.segments) for r in formatted.collect())
    got = {r.conv_id: r for r in chat.read_back(formatted).collect()}
    for conv in {r[0] for r in rows}:
        turns = sorted(((t is not None, t or 0), role or "", text or "") for c, t, role, text in rows if c == conv)
        assert [(t.role, t.text) for t in got[conv].turns] == [(role, text) for _, role, text in turns]
        assert got[conv].loss_text == "".join(text for _, role, text in turns if role == "assistant")


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((1500, 16)) * rng.uniform(0.5, 2, (1500, 1))
    vectors[200:700] = vectors[200]  # a third of all rows are the same
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None] + [1.0] * 15), (2080, [1.0, 2.0]), (None, [1.0] * 16)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest(frame, frame.where("vec_id % 20 = 0"), k=10, block_rows=400, block_queries=30).collect()
    by_query = {}
    for r in found:
        by_query.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert set(by_query) == set(range(0, 1500, 20))
    hits = 0
    for q, own in by_query.items():
        own.sort()
        scores = vectors @ vectors[q]
        assert [r for r, _, _ in own] == list(range(1, 11)) and all(v != q and abs(s - scores[v]) < 1e-9 for _, v, s in own)
        scores[q] = -np.inf
        hits += len({v for _, v, _ in own} & set(np.lexsort((np.arange(1500), -scores.round(9)))[:10].tolist()))
    assert hits / (10 * len(by_query)) >= 0.9
    few = frame.where("vec_id < 3")
    assert len(neighbours.nearest(few, few).collect()) == 6
    assert neighbours.nearest(frame.limit(0), frame).collect() == []


@pytest.mark.parametrize("block_rows", [37, 64, 100, 999])
def test_equal_vectors_are_ranked_by_id(spark, block_rows):
    rng = np.random.default_rng(block_rows)
    rows = [(i, v.tolist()) for i, v in enumerate(np.repeat(rng.standard_normal((20, 33)), 10, axis=0)[rng.permutation(200)])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(frame, frame.where("vec_id % 20 = 0"), k=20, block_rows=block_rows).orderBy("query_id", "rank").collect()
    same = dict((i, tuple(v)) for i, v in rows)
    for a, b in zip(found, found[1:]):
        if a.query_id == b.query_id and same[a.vec_id] == same[b.vec_id]:
            assert a.score == b.score and a.vec_id < b.vec_id


@pytest.mark.parametrize("apart", [0.3, 0.35, 0.42, 0.5, 0.6, 0.7, 0.85])
def test_neighbours_inside_clusters_are_found(apart):
    """Whatever the distance between members of a cluster, the search goes on until it finds nearly all of them."""
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((50, 384))
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    vectors = np.repeat(centres, 60, axis=0) + rng.standard_normal((3000, 384)) * apart / np.sqrt(2 * 384)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    block, hits = neighbours.Block(np.arange(3000), vectors, 1.0), 0
    for q in range(0, 3000, 30):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        hits += len(set(block.search(q, vectors[q], 20)[0].tolist()) & set(np.argsort(-scores)[:20].tolist()))
    assert hits / 2000 >= 0.95


@pytest.mark.parametrize("kind", ["spread", "clustered", "repeated", "few"])
def test_search_keeps_to_windows_counted_by_hand(kind):
    rng = np.random.default_rng(11)
    vectors = {"spread": rng.standard_normal((900, 12)) * rng.uniform(0.1, 2, (900, 1)),
               "clustered": np.repeat(rng.standard_normal((15, 12)), 40, axis=0) + 0.1 * rng.standard_normal((600, 12)),
               "repeated": np.repeat(rng.standard_normal((6, 12)), 50, axis=0), "few": rng.standard_normal((4, 12))}[kind]
    ids = np.arange(len(vectors)) // 2 * 2  # every id twice
    longest = np.linalg.norm(vectors, axis=1).max()
    block, scaled = neighbours.Block(ids, vectors, longest), vectors / longest
    places = np.column_stack([scaled, np.sqrt(np.maximum(0, 1 - (scaled ** 2).sum(axis=1)))]) @ block.lines
    for q in range(0, len(vectors), 23):
        norm, radius = np.linalg.norm(vectors[q]), neighbours.FIRST_RADIUS
        scores = (vectors * vectors[q]).sum(axis=1)
        apart = np.abs(places - vectors[q] / norm @ block.lines[:-1])
        while True:
            hits = (apart < neighbours.WINDOW * radius).sum(axis=1)
            want = sorted((-scores[i], ids[i]) for i in np.flatnonzero((hits >= neighbours.COLLISIONS) & (ids != ids[q])))[:10]
            near = len(want) == 10 and 2 + 2 * want[-1][0] / (norm * longest) <= (neighbours.NEAR * radius) ** 2
            if near or hits.min() == neighbours.PROJECTIONS:
                break
            radius *= neighbours.WIDEN
        found = block.search(ids[q], vectors[q], 10)
        assert list(zip(-found[1], found[0])) == want


def test_search_ends_for_a_vector_too_short_to_have_a_direction():
    block = neighbours.Block(np.arange(50), np.random.default_rng(1).standard_normal((50, 8)), 9.0)
    with np.errstate(all="ignore"):
        assert len(block.search(-1, np.full(8, 1e-200), 5)[0]) == 0
