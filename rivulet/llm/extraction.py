"""Main text of web pages by belief propagation over their element trees.

Every block element is a node that is content, something else, or what
surrounds both.  What a node looks like (the words of its class and id, how
much text and how many links it holds) and how a parent's kind passes to its
children are learnt from labelled pages: those that mark their article.  One pass of
messages from the leaves up and one down give the probability of each node
being content.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import table

TAG = re.compile(r"""<!--.*?-->|<!--.*|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+>|[^>]*>)""", re.S)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
WORDS = re.compile(r"[a-z]+")

# Elements that are part of a line of text; all others begin a block.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr "
                   "math semantics mrow mi mn mo ms mtext mspace mfrac msqrt mroot msub msup msubsup munder mover mstyle".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose inside is not markup, and is never shown.
RAW = frozenset("script style noscript template iframe svg annotation annotation-xml object".split())
# An opening tag ends an open element of the same kind.
CLOSES = {**{t: {t} for t in ("p", "li", "option", "tr")}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"},
          "td": {"td", "th"}, "th": {"td", "th"},
          **{t: {"p"} for t in "article aside div dl footer form h1 h2 h3 h4 h5 h6 header main nav ol pre section table ul".split()}}

# Elements that any part of a page is made of; the others speak for what they hold.
PLAIN = frozenset("body div p ul ol li dl dt dd h1 h2 h3 h4 h5 h6 table thead tbody tfoot tr td th section blockquote "
                  "pre figure figcaption caption details summary center".split())

# A header inside these is theirs, with their headline, not the page's.
OWN_HEADER = frozenset("article main section".split())
# A heading's class and id tell of its rank or its wording, and those of the others of what the page has;
# neither tells which part of the page this is.
UNNAMED = frozenset("h1 h2 h3 h4 h5 h6 body main".split())

# What elements and roles say before any page is seen.
CONTENT_ELEMENTS = frozenset("article main".split())
OTHER_ELEMENTS = frozenset("nav menu header footer aside form button select textarea head title dialog search banner navigation "
                           "contentinfo complementary toolbar".split())

# What words of classes and ids say.  An article's element may enclose such parts, so its mark says nothing about them.
OTHER_PARTS = frozenset("nav menu footer aside sidebar ad ads advert advertisement sponsor cookie consent popup comment comments "
                        "reply respond share social related recommended newsletter subscribe breadcrumb breadcrumbs pagination "
                        "login promo navigation disclaimer toolbar".split())
CONTENT_PARTS = frozenset("article main content post entry story articlebody".split())
# These are names of an article's own parts as well.
OTHER_HINTS = frozenset("header banner notice alert modal form button search widget".split())

CONTENT_NAMES = {f"<{e}>" for e in CONTENT_ELEMENTS}
OTHER_NAMES = OTHER_PARTS | {f"<{e}>" for e in OTHER_ELEMENTS}

OTHER, CONTENT, AROUND = range(3)
NAMED = 1e6  # how much likelier such an element is in its own kind of node than in the others
PART = 100.0  # the same for words that name a part
HINT = 5.0  # and for those that only hint at one
SEEN_BEFORE = 20  # labelled nodes that what is known of a word counts as much as
LEARNT = 5.0  # the most that any single learnt feature may say
# Least probability of a child's kind (column) under each kind of parent: pages to come may be built
# otherwise than the labelled ones, with notices inside articles or articles without an element of their own.
LEAST = [[0.01, 0.01, 0.01], [0.1, 0.01, 0.01], [0.01, 0.4, 0.01]]


class Node:
    __slots__ = ("tag", "parent", "names", "text", "links")

    def __init__(self, tag: str, parent: int, names: list[str]):
        self.tag, self.parent, self.names, self.text, self.links = tag, parent, names, 0, 0


def look_names(tag: str, attributes: str) -> list[str]:
    """What a node is called: its element and roles in angle brackets, the words of its class and id as they are."""
    own, words = [] if tag in PLAIN else [f"<{tag}>"], []
    for kind, value in NAMES.findall(attributes):
        if kind.lower() == "role":
            own += [f"<{w}>" for w in WORDS.findall(value.lower())]
        elif tag not in UNNAMED:
            words += WORDS.findall(value.lower())
    if tag == "article" and not OTHER_PARTS.isdisjoint(words):
        if CONTENT_PARTS.isdisjoint(words):
            return words  # a comment or a teaser that is an article of its own
        words = [w for w in words if w not in OTHER_PARTS]  # an article that has comments
    return own + words


def parse(page: str | None) -> tuple[list[Node], list[tuple[int, str]]]:
    """Block elements in page order, parents first, and the stretches of text with the node each is in.

    A line break or the edge of a block gives a stretch of one space.
    """
    nodes, pieces, stack, anchors = [Node("html", -1, [])], [], [0], 0
    at, page, open_ = 0, page or "", Counter()

    def say(text: str) -> None:
        if text:
            own = nodes[stack[-1]]
            own.text += len(text)
            own.links += len(text) if anchors else 0
            pieces.append((stack[-1], text))

    size = len(page)
    last = page.rfind(">") + 1  # no tag ends after it, so none is looked for
    while at < size:
        found = TAG.search(page, at, last)
        if not found:
            say(page[at:].partition("<!--")[0])
            break
        say(page[at:found.start()])
        at = found.end()
        if not found[2]:
            if found[0].startswith("<!--") and not found[0].endswith("-->"):
                break  # a comment without an end hides the rest
            continue
        tag, closing = found[2].lower(), bool(found[1])
        if tag in RAW:
            if not closing and not found[3].endswith("/>"):
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
                at = end.end() if end else size
            continue
        if tag == "a":
            anchors = int(not closing)
        if tag in INLINE:
            continue
        pieces.append((stack[-1], " "))
        if tag in VOID:
            continue
        if closing:
            while open_[tag]:
                ended = nodes[stack.pop()].tag
                open_[ended] -= 1
                if ended == tag:
                    break
            continue
        if len(stack) > 1 and nodes[stack[-1]].tag in CLOSES.get(tag, ()):
            open_[nodes[stack.pop()].tag] -= 1
        if tag == "html":
            continue
        own_header = tag == "header" and any(open_[t] for t in OWN_HEADER)
        nodes.append(Node(tag, stack[-1], look_names("div" if own_header else tag, found[3])))
        stack.append(len(nodes) - 1)
        open_[tag] += 1
    unwrap_forms(nodes)
    return nodes, pieces


def unwrap_forms(nodes: list[Node]) -> None:
    """Take a form that holds most of the page's text for a plain element: some sites put the whole page into one."""
    if any(node.tag == "form" for node in nodes):
        held = [node.text for node in nodes]
        for i in range(len(nodes) - 1, 0, -1):
            held[nodes[i].parent] += held[i]
        for node, text in zip(nodes, held):
            if node.tag == "form" and 2 * text > held[0]:
                node.names = [n for n in node.names if n != "<form>"]


def features(node: Node) -> list[str]:
    """What a node looks like."""
    size = "none" if not node.text else "short" if node.text < 25 else "some" if node.text < 100 else "long"
    return [f"{size} {'linked' if node.links * 2 > node.text else 'plain'}", *dict.fromkeys(node.names)]


def marked(nodes: list[Node]) -> list[int] | None:
    """Labels of a page that marks its article: content inside it, but not inside what is usually something else."""
    labels = []
    for node in nodes:
        above = labels[node.parent] if node.parent >= 0 else OTHER
        article = not CONTENT_NAMES.isdisjoint(node.names)
        other = not OTHER_NAMES.isdisjoint(node.names)
        labels.append(CONTENT if article else OTHER if other else above)
    for i in range(len(nodes) - 1, 0, -1):
        if labels[i] != OTHER and labels[nodes[i].parent] == OTHER:
            labels[nodes[i].parent] = AROUND
    return labels if CONTENT in labels else None


def observe(page: str | None) -> Counter:
    """Counts of (feature, label) and of (parent's label, label) on a labelled page; none on others."""
    nodes, _ = parse(page)
    seen, labels = Counter(), marked(nodes)
    for node, label in zip(nodes, labels or ()):
        seen.update((f, label) for f in features(node))
        seen["", label] += 1
        if node.parent >= 0:
            seen[f"{labels[node.parent]}>", label] += 1
    return seen


class TreeModel:
    """Potentials of nodes and of parent-child pairs, from the counts that ``observe`` gives."""

    def __init__(self, counts: dict[tuple[str, int], float]):
        kinds = (OTHER, CONTENT, AROUND)
        total = [counts.get(("", k), 0) + 10 for k in kinds]
        known = {w: (kind, factor) for words, kind, factor in (
            (OTHER_PARTS, OTHER, PART), (OTHER_HINTS, OTHER, HINT), (CONTENT_PARTS, CONTENT, PART)) for w in words}
        self.looks = {}
        for name in {f for f, _ in counts} | known.keys():
            kind, factor = known.get(name, (None, LEARNT))
            before = [SEEN_BEFORE * t / sum(total) / (1 if k == kind else factor) if name in known else 1 for k, t in zip(kinds, total)]
            shares = np.array([(counts.get((name, k), 0) + before[k]) / total[k] for k in kinds])
            self.looks[name] = np.maximum(shares / shares.max(), 1 / factor)
        for elements, kind in ((OTHER_ELEMENTS, OTHER), (CONTENT_ELEMENTS, CONTENT)):
            self.looks |= {f"<{e}>": np.where(np.arange(3) == kind, 1, 1 / NAMED) for e in elements}
        self.looks = {name: tuple(map(float, v)) for name, v in self.looks.items()}
        rows = np.array([[counts.get((f"{p}>", k), 0) + 1 + 8 * (p == k) for k in kinds] for p in kinds], float)
        rows = np.maximum(rows / rows.sum(axis=1, keepdims=True), LEAST)
        self.passed = (rows / rows.sum(axis=1, keepdims=True)).tolist()

    def content(self, nodes: list[Node]) -> list[float]:
        """Probability of each node being content, by messages up and then down the tree."""
        (oo, oc, oa), (co, cc, ca), (ao, ac, aa) = self.passed
        up = []
        for node in nodes:
            o = c = a = 1.0
            for f in features(node):
                x, y, z = self.looks.get(f, (1.0, 1.0, 1.0))
                o, c, a = o * x, c * y, a * z
            up.append((o, c, a))
        sent = [(1.0, 1.0, 1.0)] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):
            o, c, a = up[i]
            x, y, z = oo * o + oc * c + oa * a, co * o + cc * c + ca * a, ao * o + ac * c + aa * a
            top = max(x, y, z)
            sent[i] = x, y, z = x / top, y / top, z / top
            o, c, a = up[nodes[i].parent]
            o, c, a = o * x, c * y, a * z
            top = max(o, c, a)
            up[nodes[i].parent] = o / top + 1e-200, c / top + 1e-200, a / top + 1e-200
        o, c, a = up[0]
        belief = [(o * 0.1, c * 0.01, a)]  # a whole page is hardly ever content
        for i in range(1, len(nodes)):
            (o, c, a), (x, y, z) = belief[nodes[i].parent], sent[i]
            o, c, a = o / (x + 1e-100), c / (y + 1e-100), a / (z + 1e-100)  # the parent without what this node told it
            x, y, z = up[i]
            x, y, z = x * (o * oo + c * co + a * ao), y * (o * oc + c * cc + a * ac), z * (o * oa + c * ca + a * aa)
            total = x + y + z
            belief.append((x / total, y / total, z / total))
        return [c / (o + c + a) for o, c, a in belief]

    def extract(self, page: str | None) -> str:
        """Text of the content nodes in page order, white space turned into single spaces."""
        nodes, pieces = parse(page)
        shown = [p >= 0.5 for p in self.content(nodes)]
        return " ".join("".join(html.unescape(t) if shown[i] else " " for i, t in pieces).split())


def learn(pages: DataFrame, sample: int = 2000) -> TreeModel:
    """Learn the potentials from at most ``sample`` pages (page_id, html), those whose page_id has the smallest hash."""
    chosen = pages.select("page_id").where("page_id IS NOT NULL").distinct().orderBy(F.xxhash64("page_id")).limit(sample)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = Counter()
        for batch in batches:
            for page in batch.html:
                seen.update(observe(page))
        yield pd.DataFrame([(f, s, n) for (f, s), n in seen.items()], columns=["feature", "label", "n"])

    counts = (pages.join(F.broadcast(chosen), "page_id", "left_semi").select("html")
              .mapInPandas(count, "feature string, label int, n long").groupBy("feature", "label").agg(F.sum("n").alias("n")))
    return TreeModel({(r.feature, r.label): r.n for r in counts.collect()})


def extract_text(pages: DataFrame, model: TreeModel) -> DataFrame:
    """Per row of ``pages`` (page_id, url, html): its main text and that text's length in characters.

    Null, empty or text-less pages give an empty text.  Repeated rows are
    extracted each; other columns are ignored.
    """
    text = F.pandas_udf(lambda html_: pd.Series([model.extract(p) for p in html_], dtype=object), "string")
    return (pages.select("page_id", "url", text("html").alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, learnt from those pages that mark their article."""
    pages = table(spark, data_dir, "pages")
    return extract_text(pages, learn(pages))
