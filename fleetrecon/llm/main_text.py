"""Main text of web pages by a tree-structured graphical model.

Each block element of a page is a node that is either content or not.  What a node looks like and
what its parent is have weights, trained from labelled pages; sum-product messages up and down the
tree give the probability of every node, and the text of the nodes that are likelier content is kept.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrecon.llm.arrays import slices
from fleetrecon.sources.tables import table_path

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+>|[^>]*(?:>|\Z))", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
#: Elements left out up to their own end tag, whatever looks like markup before it; the first ones even without one.
_RAW = {"script", "style", "title", "textarea", "iframe"}
_SILENT = _RAW | {"template", "noscript", "svg"}
#: Controls whose text is left out; they hold no blocks, so a block ends one that was left open.
_CONTROLS = {"select", "button"}
_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that do not part the text around them.
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins",
           "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
           "u", "var", "img", "wbr", "input", "option", "optgroup"} | _CONTROLS
#: Elements that end an open element of the same group.
_CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
              "td": {"td", "th"}, "th": {"td", "th"}}
_TAGS = ("article", "main", "section", "div", "nav", "header", "footer", "aside", "form", "p", "h1", "h2", "h3", "ul",
         "ol", "li", "blockquote", "pre", "table", "figure", "dialog", "body")
#: Words of class, id and role names that tell what a block is for.
_WORDS = (
    ("article", "content", "post", "entry", "story", "main", "body", "text", "prose"),
    ("nav", "navigation", "menu", "navbar", "breadcrumb", "breadcrumbs", "pagination", "toc"),
    ("header", "masthead", "topbar", "banner", "hero"),
    ("footer", "foot", "copyright", "legal", "colophon"),
    ("sidebar", "aside", "widget", "complementary", "related", "recommended", "trending"),
    ("ad", "ads", "advert", "advertisement", "adsense", "promo", "sponsor", "sponsored", "promotion"),
    ("cookie", "cookies", "consent", "notice", "alert", "popup", "modal", "overlay", "gdpr"),
    ("comment", "comments", "reply", "replies", "respond", "disqus", "discussion"),
    ("newsletter", "subscribe", "signup", "login", "search", "form", "share", "social", "sharing"))
_WORD_GROUP = {w: len(_TAGS) + i for i, group in enumerate(_WORDS) for w in group}
_LONG, _SHORT, _LINKS, _BIAS = range(len(_TAGS) + len(_WORDS), len(_TAGS) + len(_WORDS) + 4)

#: Pages made up for training: markup around WORDS, a sentence, or LINKS, a list of links.  The value of
#: data-main says whether an element and what is in it belong to the main text.
LABELLED_PAGES = (
    "<nav>LINKS</nav><div class=ad>WORDS</div><article data-main=1><h1>WORDS</h1><p>WORDS</p><p>WORDS</p></article>"
    "<footer>WORDS</footer>",
    "<header><h1>WORDS</h1>LINKS</header><main data-main=1><h1>WORDS</h1><p>WORDS</p><ul><li>WORDS</li><li>WORDS</li></ul>"
    "<div class=share data-main=0>LINKS</div><p>WORDS</p></main><aside><p>WORDS</p></aside><footer><p>WORDS</p></footer>",
    "<div class=navbar>LINKS</div><div class='post entry-content' data-main=1><h2>WORDS</h2><p>WORDS</p><blockquote><p>WORDS"
    "</p></blockquote><div class=advert data-main=0><p>WORDS</p></div><p>WORDS</p></div><div class=sidebar><p>WORDS</p>"
    "LINKS</div><div class=footer><p>WORDS</p></div>",
    "<div class=cookie-notice><p>WORDS</p></div><article data-main=1><header><h1>WORDS</h1></header><section><h2>WORDS</h2>"
    "<p>WORDS</p><pre>WORDS</pre></section><section><p>WORDS</p><table><tr><td>WORDS</td></tr></table></section>"
    "<section class=comments data-main=0><h3>WORDS</h3><div><p>WORDS</p></div></section></article>"
    "<section id=comments><h2>WORDS</h2><p>WORDS</p><p>WORDS</p></section><form><p>WORDS</p></form>",
    "<div><div class=menu>LINKS</div></div><div data-main=1><div><h1>WORDS</h1><p>WORDS</p><p>WORDS</p></div>"
    "</div><div class=related>LINKS</div><div class=newsletter><p>WORDS</p></div>",
    "<article data-main=1><h1>WORDS</h1><p>WORDS</p><aside data-main=0><p>WORDS</p></aside><form data-main=0><p>WORDS</p>"
    "</form><figure><p>WORDS</p></figure><nav data-main=0>LINKS</nav><footer data-main=0><p>WORDS</p></footer></article>"
    "<aside class=widget>LINKS</aside><div class=comment-list><article><p>WORDS</p></article></div>",
    "<div id=content data-main=1><div><h2>WORDS</h2><p>WORDS</p></div><ol><li>WORDS</li></ol><div class=notice data-main=0>"
    "WORDS</div></div><dialog class=modal><p>WORDS</p></dialog><div class=banner>WORDS</div>",
    "<body data-main=1><h1>WORDS</h1><p>WORDS</p><p>WORDS</p><ul data-main=0>LINKS</ul><div class=footer data-main=0>WORDS"
    "</div></body>",
    "<body data-main=1><div class=header data-main=0>WORDS</div><div><div><p>WORDS</p><p>WORDS</p></div></div>"
    "<div class=sidebar data-main=0><p>WORDS</p></div></body>",
    "<section data-main=1><h1>WORDS</h1><div><p>WORDS</p><p>WORDS</p></div></section><ul>LINKS</ul><footer><div><p>WORDS</p>"
    "</div></footer>")


class Page:
    """The block elements of a page in page order, and its text pieces with the block each is in."""

    def __init__(self, source: str):
        self.parent, self.features, self.labels = [-1], [{_BIAS}], [0]
        self.pieces: list[tuple[int, str]] = []
        self.size, self.linked = [0], [0]
        self.stack, self.opened = [("", 0)], Counter()  # open elements with the node each is in; -1 is left out
        at, endless = 0, set()
        while m := _MARKUP.search(source, at):
            tag = (m[2] or "").lower()
            self._text(source[at:m.start()])
            at = m.end()
            if not tag:
                continue
            if m[1]:
                if self.opened[tag]:
                    self._close(next(i for i in range(len(self.stack) - 1, 0, -1) if self.stack[i][0] == tag))
                if tag not in _INLINE:
                    self._part()
            elif tag in _SILENT and not m[3].endswith("/>"):
                end = None if tag in endless else re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.I).search(source, at)
                if end:
                    at = end.end()
                elif tag in _RAW:
                    at = len(source)
                else:
                    endless.add(tag)
            elif tag in _EMPTY:
                if tag not in _INLINE:
                    self._part()
            elif tag in _INLINE:
                self._push(tag, -1 if tag in _CONTROLS else self.stack[-1][1])
            else:
                self._open(tag, m[3])
        self._text(source[at:])
        for node, (size, linked) in enumerate(zip(self.size, self.linked, strict=True)):
            if size:
                self.features[node].add(_LONG if size >= 100 else _SHORT)
                if linked * 2 > size:
                    self.features[node].add(_LINKS)

    def _push(self, tag: str, node: int) -> None:
        self.stack.append((tag, node))
        self.opened[tag] += 1

    def _close(self, depth: int) -> None:
        """End the open elements from a depth on."""
        self.opened.subtract(tag for tag, _ in self.stack[depth:])
        del self.stack[depth:]

    def _part(self) -> None:
        """Part the text before from the text after."""
        if self.stack[-1][1] >= 0:
            self.pieces.append((self.stack[-1][1], " "))

    def _text(self, text: str) -> None:
        node = self.stack[-1][1]
        if text and node >= 0:
            text = html.unescape(text)
            self.pieces.append((node, text))
            self.size[node] += len(text.strip())
            self.linked[node] += (self.opened["a"] > 0) * len(text.strip())

    def _open(self, tag: str, attributes: str) -> None:
        stack, closes = self.stack, _CLOSED_BY.get(tag, {"p"})
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] in closes:
                self._close(i)
            elif stack[i][0] in _INLINE:
                continue
            break
        while stack[-1][0] in _INLINE and (tag not in ("li", "td", "th") or stack[-1][1] < 0):
            self._close(len(stack) - 1)  # an inline element left open ends with its block
        up = stack[-1][1]
        found = {_BIAS, *([_TAGS.index(tag)] if tag in _TAGS else [])}
        for name in _NAMES.findall(attributes):
            found.update(_WORD_GROUP[w] for w in re.findall(r"[a-z]+", name.lower()) if w in _WORD_GROUP)
        label = re.search(r"data-main=(\d)", attributes)
        self.labels.append(int(label[1]) if label else self.labels[up])
        self.parent.append(up)
        self.features.append(found)
        self.size.append(0)
        self.linked.append(0)
        self.pieces.append((up, " "))
        self._push(tag, len(self.parent) - 1)


def _add(a: float, b: float) -> float:
    """log(exp(a) + exp(b))"""
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


def marginals(parent: list[int], odds: list[float], pair: list[list[float]]) -> tuple[list[float], np.ndarray]:
    """Sum-product on a tree whose parents come before their children.

    odds: log odds of content from each node's own features; pair[a][b]: weight of a child b below a
    parent a.  Returns the probability of content of each node and the expected number of each pair.
    """
    n = len(parent)
    no, yes = [0.0] * n, list(odds)  # own evidence and all messages from below
    up = [(0.0, 0.0)] * n
    for i in range(n - 1, 0, -1):
        up[i] = tuple(_add(pair[a][0] + no[i], pair[a][1] + yes[i]) for a in (0, 1))
        no[parent[i]] += up[i][0]
        yes[parent[i]] += up[i][1]
    chance, pairs = [0.0] * n, np.zeros((2, 2))
    for i in range(n):
        if i:
            above = (no[parent[i]] - up[i][0], yes[parent[i]] - up[i][1])
            joint = [[above[a] + pair[a][b] + (no[i], yes[i])[b] for b in (0, 1)] for a in (0, 1)]
            top = max(map(max, joint))
            joint = np.exp(np.array(joint) - top)
            pairs += joint / joint.sum()
            down = [_add(above[0] + pair[0][b], above[1] + pair[1][b]) for b in (0, 1)]
            no[i] += down[0]
            yes[i] += down[1]
        chance[i] = 1 / (1 + math.exp(min(700, no[i] - yes[i])))
    return chance, pairs


def fit(pages: list[str], steps: int = 200, rate: float = 0.5, decay: float = 0.002) -> tuple[np.ndarray, np.ndarray]:
    """Feature weights and pair weights that make the labels of ``pages`` likely, by adaptive gradient ascent."""
    trees = [Page(p) for p in pages]
    weights, pair = np.zeros(_BIAS + 1), np.zeros((2, 2))
    seen, pair_seen = np.full(_BIAS + 1, 1e-9), np.full((2, 2), 1e-9)
    for _ in range(steps):
        step, pair_step = np.zeros(len(weights)), np.zeros((2, 2))
        for t in trees:
            chance, pairs = marginals(t.parent, [sum(weights[f] for f in fs) for fs in t.features], pair.tolist())
            for fs, p, y in zip(t.features, chance, t.labels, strict=True):
                step[list(fs)] += y - p
            for i, up in enumerate(t.parent[1:], 1):
                pair_step[t.labels[up], t.labels[i]] += 1
            pair_step -= pairs
        for value, slope, total in ((weights, step, seen), (pair, pair_step, pair_seen)):
            slope = slope / len(trees) - decay * value
            total += slope**2
            value += rate * slope / np.sqrt(total)
    return weights, pair


@cache
def default_model() -> tuple[np.ndarray, np.ndarray]:
    """The model of the labelled pages above, each with long and with short texts."""
    links = "<ul><li><a>word word</a></li><li><a>word</a></li></ul>"
    return fit([p.replace("LINKS", links).replace("WORDS", text) for p in LABELLED_PAGES
                for text in ("word " * 40, "word word")])


def extract(source: str, model: tuple[list[float], list[list[float]]]) -> str:
    """The main text of one page."""
    page = Page(source)
    weights, pair = model
    chance = _chances(page, weights, pair)
    return " ".join("".join(text if chance[node] >= 0.5 else " " for node, text in page.pieces).split())


def _chances(page: Page, weights: list[float], pair: list[list[float]]) -> list[float]:
    return marginals(page.parent, [sum([weights[f] for f in fs]) for fs in page.features], pair)[0]


def main_texts(pages: DataFrame, model: tuple[np.ndarray, np.ndarray] | None = None) -> DataFrame:
    """(page_id, url, text, n_chars) of every row: the main text of its whole html.

    Character references are decoded and white space becomes single spaces.  Null or empty html,
    and a page without content, give an empty text.  Other columns are left out.
    """
    weights, pair = (x.tolist() for x in (model or default_model()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "html"):
            texts = [extract(x or "", (weights, pair)) for x in b["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [b["page_id"], b["url"], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                names=["page_id", "url", "text", "n_chars"])
    return pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), "html").mapInArrow(
        run, "page_id bigint, url string, text string, n_chars bigint")


def page_main_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every page."""
    return main_texts(spark.read.parquet(table_path(base, "pages")))
