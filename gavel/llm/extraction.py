"""Main text of web pages by a tree-structured graphical model.

Each block element of a page is a node that is content or not. A node's own traits
(tag, words in its class and id, text and links) speak for one or the other, and
potentials between parent and child pass that on, so a paragraph follows the section
it stands in. Messages go up and down the tree once and give the exact probability of
each node. The weights are trained from labelled pages, by default those of
``gavel.llm.layouts``.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from html.parser import HTMLParser
from math import exp, log

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.common import broadcast_object

BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th
thead tr ul""".split())
#: Elements whose text a browser doesn't show as text.
HIDDEN = frozenset("head script style template noscript title textarea select button svg iframe object canvas".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: An open element of the key is closed by a start tag of the value.
CLOSED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
             "th": {"td", "th", "tr"}, "button": BLOCKS, "select": BLOCKS}
#: Whatever else comes in the head, a tag or text, ends it and starts the body.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
#: Passed as an attribute by labelled pages: "1" for content, "0" for what is not, for the element and all below.
LABEL = "data-main"
NAMES = re.compile("[a-z]+")


class Page(HTMLParser):
    """The block elements of a page: parent, traits and label of each, and the texts they hold."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.traits, self.labels, self.marked = [-1], [["tag=page"]], [0], [True]
        self.texts: list[tuple[int, str]] = []
        self.letters, self.links = [0], [0]
        self.open, self.buffer, self.hidden, self.anchors = [("", 0)], [], 0, 0
        self.depth: dict[str, int] = defaultdict(int)  # open elements of each tag
        self.feed(html)
        self.close()
        self.end_text()
        for i in range(len(self.parents) - 1, 0, -1):
            self.letters[self.parents[i]] += self.letters[i]
            self.links[self.parents[i]] += self.links[i]
        for traits, letters, links in zip(self.traits, self.letters, self.links, strict=True):
            traits.append("text=" + ("none" if not letters else "short" if letters < 40 else "long"))
            traits.append("links=" + ("many" if links > letters / 2 else "some" if links else "none"))

    def end_text(self) -> None:
        text = " ".join("".join(self.buffer).split())
        self.buffer.clear()
        if text:
            self.texts.append((self.open[-1][1], text))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1][0] == "head" and tag not in IN_HEAD:
            self.leave()
        if tag in HIDDEN or tag in BLOCKS or tag in CLOSED_BY:
            while len(self.open) > 1 and tag in CLOSED_BY.get(self.open[-1][0], ()):
                self.leave()
        if tag in HIDDEN:
            self.open.append((tag, self.open[-1][1]))
            self.depth[tag] += 1
            self.hidden += 1
        elif tag in BLOCKS:
            self.end_text()
            if tag not in VOID:
                self.enter(tag, attrs)
        elif tag == "br":
            self.buffer.append(" ")
        elif tag == "a":
            self.anchors = 1

    def enter(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        parent, given = self.open[-1][1], dict(attrs)
        names = NAMES.findall(" ".join(given.get(k) or "" for k in ("class", "id", "role")).lower())
        label = given.get(LABEL)
        self.labels.append(self.labels[parent] if label is None else int(label))
        self.parents.append(parent)
        self.traits.append([f"tag={tag}", *{f"name={n}" for n in names}])
        self.marked.append(bool(names) or tag in ("article", "aside", "footer", "form", "header", "main", "nav", "section"))
        self.letters.append(0)
        self.links.append(0)
        self.open.append((tag, len(self.parents) - 1))
        self.depth[tag] += 1

    def leave(self) -> None:
        self.end_text()
        tag = self.open.pop()[0]
        self.depth[tag] -= 1
        self.hidden -= tag in HIDDEN

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a browser ignores the slash of <p/>

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.anchors = 0
        elif self.depth.get(tag):
            while self.open[-1][0] != tag:
                self.leave()
            self.leave()

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and data.strip():
            self.leave()
        if not self.hidden:
            self.buffer.append(data)
            node, size = self.open[-1][1], len(data.strip())
            self.letters[node] += size
            self.links[node] += size * self.anchors


Edges = tuple[float, float, float]  # weights of (parent, child) labels (0, 1), (1, 0) and (1, 1); (0, 0) has none


def _message(edge: Edges, odds: float, down: bool) -> float:
    """Log-odds that a node with these odds sends to its parent, or ``down`` to a child."""
    apart = edge[:2] if down else edge[1::-1]  # weights for the receiver being content alone, and the sender alone
    odds = min(max(odds, -30.0), 30.0)
    return log((exp(apart[0]) + exp(edge[2] + odds)) / (1 + exp(apart[1] + odds)))


class Model:
    """Weights of traits, and of parent-child labels for plain and for marked children."""

    def __init__(self):
        self.weights: dict[str, float] = defaultdict(float)
        self.edges: list[Edges] = [(0.0, 0.0, 0.0), (0.0, 0.0, 0.0)]

    def odds(self, page: Page) -> tuple[list[float], list[float], list[float]]:
        """Log-odds of content for each node; those from below, and its message up."""
        weights, parents, edges = self.weights, page.parents, self.edges
        below = [sum([weights.get(t, 0.0) for t in traits]) for traits in page.traits]
        up = [0.0] * len(below)
        for i in range(len(below) - 1, 0, -1):
            up[i] = _message(edges[page.marked[i]], below[i], False)
            below[parents[i]] += up[i]
        whole = below[:]
        for i in range(1, len(below)):
            whole[i] += _message(edges[page.marked[i]], whole[parents[i]] - up[i], True)
        return whole, below, up

    def text(self, html: str) -> str:
        """The content blocks in page order, one a line."""
        page = Page(html)
        odds = self.odds(page)[0]
        return "\n".join(text for node, text in page.texts if odds[node] > 0)


def train(pages: Iterable[str], rounds: int = 150, rate: float = 0.3, penalty: float = 0.002) -> Model:
    """Fit a model to labelled pages by gradient steps on their exact log-likelihood.

    Pages mark content with the attribute LABEL. Meant for some dozens to thousands of pages.
    """
    model, read = Model(), [Page(p) for p in pages]
    seen: dict[object, float] = defaultdict(lambda: 1e-6)
    for _ in range(rounds):
        slope: dict[object, float] = defaultdict(float)
        for page in read:
            whole, below, up = model.odds(page)
            for i, traits in enumerate(page.traits):
                miss = page.labels[i] - 1 / (1 + exp(-min(max(whole[i], -30.0), 30.0)))
                for t in traits:
                    slope[t] += miss
                if i:
                    kind, parent = page.marked[i], page.parents[i]
                    rest, edge = whole[parent] - up[i], model.edges[page.marked[i]]
                    odds = [0.0, edge[0] + below[i], edge[1] + rest, edge[2] + below[i] + rest]
                    shares = [exp(x - max(odds)) for x in odds]
                    for k in (1, 2, 3):
                        slope[kind, k - 1] += (2 * page.labels[parent] + page.labels[i] == k) - shares[k] / sum(shares)
        edges = [list(e) for e in model.edges]
        for key, value in slope.items():
            old = model.weights[key] if isinstance(key, str) else edges[key[0]][key[1]]
            value -= penalty * len(read) * old
            seen[key] += value * value
            new = old + rate * value / seen[key] ** 0.5
            if isinstance(key, str):
                model.weights[key] = new
            else:
                edges[key[0]][key[1]] = new
        model.edges = [tuple(e) for e in edges]
    return model


def main_text(pages: DataFrame, model: Model, html_col: str = "html") -> DataFrame:
    """Add ``main_text`` to each row; a null page has none, and neither has one without content.

    A column named ``main_text`` is replaced.
    """
    shared = broadcast_object(pages.sparkSession, model)

    def run(html: pd.Series) -> pd.Series:
        return pd.Series([shared.value.text(h or "") for h in html], dtype=object)
    return pages.withColumn("main_text", F.pandas_udf(run, "string")(F.col(f"`{html_col}`")))
