"""Main text of web pages from a tree-structured graphical model over their elements.

Each element is content or clutter. Its tag, its class and id words, its length and its share of
link text speak for one or the other; an element's label also depends on its parent's. Messages
passed up and then down the tree give the exact probability of content for every element. The model
is counted from pages whose own markup labels some elements (``article``, ``nav``, ...).
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from observa.sources.tables import read_table

#: Markup words that label an element as clutter or as content.
CLUTTER = frozenset(
    "nav header footer aside form menu navbar navigation breadcrumb breadcrumbs sidebar ad ads advert adverts advertisement banner sponsored "
    "promo cookie cookies consent notice newsletter subscribe comment comments reply replies respond share social related "
    "recommended popup modal dialog button select pagination widget masthead toolbar".split()
)
CONTENT = frozenset("article main story post entry".split())
HIDDEN = frozenset("head script style noscript template iframe svg canvas object textarea option".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: A start tag closes an open element of these, as HTML leaves out their end tags.
CLOSES = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
TRAINING_PAGES = 2000
PRIOR = 20


class _Tree(HTMLParser):
    """Elements as parent numbers, tags and markup words, and the text pieces in page order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.tags, self.words, self.pieces, self.open = [-1], ["#page"], [frozenset()], [], [0]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.pieces.append((self.open[-1], None))
            closed = CLOSES.get(tag, {"p"})
            while self.tags[self.open[-1]] in closed or (self.tags[self.open[-1]] in INLINE and self._in_closed(closed)):
                self.open.pop()
        # Marks on the page as a whole tell how it is laid out, not what it holds.
        marks = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role") and tag not in ("html", "body"))
        self.parents.append(self.open[-1])
        self.tags.append(tag)
        self.words.append(frozenset(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", marks).lower())))
        if tag not in VOID:
            self.open.append(len(self.tags) - 1)

    def _in_closed(self, closed) -> bool:
        """Whether only inline elements stand between here and an element to close."""
        return next((self.tags[n] in closed for n in reversed(self.open) if self.tags[n] not in INLINE), False)

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.pieces.append((self.open[-1], None))
        for depth in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[depth]] == tag:
                del self.open[depth:]
                break
            if tag in INLINE and self.tags[self.open[depth]] not in INLINE:
                break

    def parse_marked_section(self, i, report=1):
        """Sections such as ``<![if x]>`` end at the next ``>`` and hold no text, as in browsers."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else -1

    def handle_data(self, data):
        self.pieces.append((self.open[-1], data))


def _features(tree: _Tree) -> list[list[str]]:
    size, linked = [0] * len(tree.tags), [0] * len(tree.tags)
    for node, text in tree.pieces:
        if text:
            size[node] += len(text)
            linked[node] += len(text) * (tree.tags[node] == "a")
    for node in range(len(size) - 1, 0, -1):
        size[tree.parents[node]] += size[node]
        linked[tree.parents[node]] += size[node] if tree.tags[node] == "a" else linked[node]
    return [
        [f"tag {tag}", f"length {min(n, 1 << 12).bit_length() // 2}", f"links {4 * k // max(n, 1)}", *(f"word {w}" for w in words)]
        for tag, words, n, k in zip(tree.tags, tree.words, size, linked)
    ]


def _markup_label(tag: str, words: frozenset) -> int | None:
    """0 for clutter, 1 for content, None where the markup does not say."""
    marks = words | {tag}
    return 0 if marks & CLUTTER else 1 if marks & CONTENT else None


def count_labelled(html: str | None) -> Counter:
    """Counts of features and of parent-child labels among the elements that the markup labels."""
    tree, out = _Tree(html or ""), Counter()
    labels: list[int | None] = []
    for node, (parent, tag, words, features) in enumerate(zip(tree.parents, tree.tags, tree.words, _features(tree))):
        above = labels[parent] if node else None
        own = _markup_label(tag, words)
        label = 0 if above == 0 else above if own is None else own
        labels.append(label)
        if label is not None:
            out.update((f, label) for f in features)
            out["all", label] += 1
            if above is not None:
                out[f"under {above}", label] += 1
    return out


def train(pages: DataFrame, max_pages: int = TRAINING_PAGES) -> dict:
    """Log potentials from at most ``max_pages`` pages (the smallest ids; the model has few parameters)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: Counter = Counter()
        for rows in batches:
            for html in rows.html:
                sums.update(count_labelled(html))
        yield pd.DataFrame([(f, label, n) for (f, label), n in sums.items()], columns=["feature", "label", "n"])

    sample = pages.select("page_id", "html").orderBy("page_id", "html").limit(max_pages)
    found = sample.mapInPandas(count, "feature string, label int, n long").groupBy("feature", "label").agg(F.sum("n").alias("n"))
    counts = Counter({(r.feature, r.label): r.n for r in found.where("n >= 3").collect()})
    for label, marks in enumerate((CLUTTER, CONTENT)):
        for mark in marks:  # markup words weigh in even where the sample lacks them
            for kind in ("tag", "word"):
                counts[f"{kind} {mark}", label] += PRIOR * 50
    totals = np.array([counts["all", 0], counts["all", 1]]) + 100.0 * PRIOR
    weights = {f: float(np.log((counts[f, 1] + 1) / totals[1]) - np.log((counts[f, 0] + 1) / totals[0])) for f, _ in counts if f.startswith(("tag", "word", "length", "links"))}
    # Clutter holds only clutter; content may hold clutter such as adverts.
    leave = (counts["under 1", 0] + 1) / (counts["under 1", 0] + counts["under 1", 1] + PRIOR)
    return {"weights": weights, "moves": np.array([[0.999, 0.001], [min(leave, 0.1), 1 - min(leave, 0.1)]])}


def content_marginals(tree: _Tree, model: dict) -> np.ndarray:
    """Probability of content per element, by sum-product messages up and then down the tree."""
    size, weights = len(tree.tags), model["weights"]
    own, edges = [], []
    for tag, words, features in zip(tree.tags, tree.words, _features(tree)):
        label = _markup_label(tag, words)
        marked = label is not None
        # Clutter that is marked as such says next to nothing about what holds it.
        edges.append([[0.6, 0.4], [0.5, 0.5]] if label == 0 else model["moves"].tolist())
        # Length and links alone say little about one element, so they are held to a small part.
        score = sum(max(-8.0, min(8.0, weights.get(f, 0.0))) * (1.0 if marked and f[0] in "tw" else 0.1) for f in features)
        odds = np.exp(min(score, 30.0)) if score < 30 else 1e13
        own.append([1 / (1 + odds), odds / (1 + odds)])
    up = [list(pair) for pair in own]
    sent = [[1.0, 1.0]] * size
    for node in range(size - 1, 0, -1):
        clutter, content = up[node]
        message = [row[0] * clutter + row[1] * content for row in edges[node]]
        total = message[0] + message[1]
        sent[node] = [max(m / total, 1e-12) for m in message]
        above = up[tree.parents[node]]
        above[0] *= sent[node][0]
        above[1] *= sent[node][1]
        total = above[0] + above[1]
        above[0], above[1] = max(above[0] / total, 1e-30), max(above[1] / total, 1e-30)
    belief = [[0.001, 0.999]] + [[0.0, 0.0]] * (size - 1)  # the page as a whole is there for its content
    for node in range(1, size):
        above = belief[tree.parents[node]]
        rest = [above[k] / sent[node][k] for k in (0, 1)]
        pair = [up[node][j] * (rest[0] * edges[node][0][j] + rest[1] * edges[node][1][j]) for j in (0, 1)]
        total = pair[0] + pair[1]
        belief[node] = [p / total for p in pair]
    return np.array(belief)[:, 1]


def main_text(html: str | None, model: dict) -> str:
    """Text of the content elements: white space as single spaces, blocks in page order."""
    tree = _Tree(html or "")
    content = content_marginals(tree, model) >= 0.5
    hidden = [False] * len(tree.tags)
    for node in range(1, len(tree.tags)):
        hidden[node] = hidden[tree.parents[node]] or tree.tags[node] in HIDDEN
    return " ".join("".join(" " if text is None else text for node, text in tree.pieces if text is None or (content[node] and not hidden[node])).split())


def extract_text(pages: DataFrame, model: dict) -> DataFrame:
    """``pages`` with the main text in column ``text``; null and empty pages give the empty text."""
    shared = pages.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, shared.value) for h in html], dtype=object)

    return pages.withColumn("text", extract("html"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, tables_dir, "pages")
    return extract_text(pages, train(pages)).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
