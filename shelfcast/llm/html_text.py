"""Main text of web pages, chosen by boosted trees over the nodes of the page.

A page becomes a tree of its block elements. Each node is described by how
much text and how many links its subtree holds, by the words in its tag and
attributes and in those of the elements around it, and by its depth and
siblings. Boosted trees give the odds that it belongs to the article. The choice is made for the
whole tree at once: below something left out nothing is taken in again.

The trees are trained on a bounded sample of pages that say themselves where
their article is (with ``article`` or ``main``) and on a few made-up layouts.
These marks are hidden from the trees, so they also find articles without.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most pages to learn from, chosen by a hash of their address.
SAMPLE_PAGES = 400

#: Elements that run inside a line of text and don't end a block.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without content.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never text of the page.
HIDDEN = set("head script style noscript template svg math iframe object canvas select textarea button title".split())
#: What can stand in a head; anything else ends it.
IN_HEAD = set("base basefont bgsound head link meta noframes noscript script style template title".split())
#: An element closes an open one of the same group that it stands in.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements that end an open paragraph.
SECTIONS = set("address article aside blockquote body div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol pre section table ul".split())
#: Words in tags, classes, ids and roles of what surrounds an article, and may stand inside it.
AROUND = set("""ad ads advert advertisement aside banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer form
    header menu nav navbar navigation newsletter notice popup promo recommended related reply replies share sharing sidebar
    signup social sponsor sponsored subscribe toolbar widget""".split())

#: Elements with which a page says itself where its article is: they give the labels, so they are no features.
MARKS = {"article", "main"}
#: How far the log-odds must speak against something in the article for it to be left out.
LEAVING = 3.0
#: Made-up pages in common layouts, to learn from beside the real ones; "..." stands for a paragraph.
LAYOUTS = (
    "<div id=header>Site</div><ul class=menu><li><a>One</a><li><a>Two</a></ul><article><div id=content><h1>Title</h1>...</div></article>"
    "<div class=sidebar><h3>More</h3><ul><li><a>Link</a><li><a>Link</a></ul></div><div id=footer>All rights reserved</div>",
    "<header><h1>Site</h1></header><nav><a>One</a> <a>Two</a></nav><article><section class=post><h2>Title</h2>...</section></article>"
    "<div class=comments><p>A reader wrote this.</p><p>Another answered.</p></div><aside><p>Read next</p></aside><footer><p>Contact</p></footer>",
    "<table><tr><td class=navigation><a>One</a><br><a>Two</a></td><td><article><div class=text>...</div></article></td></tr></table><p class=footer>Imprint</p>",
    "<div class=wrap><div class=banner>Buy now</div><div class=cookie-notice><p>This site uses cookies.</p></div><article><div class=entry>"
    "<h1>Title</h1>...<blockquote>...</blockquote>...<ul><li>First point</li><li>Second point</li></ul></div></article><div class=related><a>Other</a></div></div>",
    "<article><div>...</div></article><form class=newsletter><p>Subscribe to the letter.</p></form>",
)

TOKEN_PLACES = 64
_NUMBERS = 9


class PageTree(HTMLParser):
    """The block elements of a page (parents first) and its text blocks in order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.tokens, self.tags = [-1], [set()], [""]
        self.blocks: list[tuple[int, list[str]]] = []  # (node, pieces of text)
        self.link_chars, self.open, self.links, self.fresh = [0], [0], 0, True
        self.hidden: list[str] = []  # the open hidden element and the open blocks in it
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag == "body" and "head" in self.hidden or self.hidden == ["head"] and tag not in IN_HEAD:
            self.hidden.clear()
        if tag in ("button", "select") and tag in self.hidden:  # these can't stand in one another
            del self.hidden[self.hidden.index(tag):]
        if tag in HIDDEN or self.hidden and tag not in INLINE and tag not in VOID:
            self.hidden.append(tag)
        if self.hidden or tag in INLINE:
            self.links += tag == "a"
            return
        self.fresh = True
        if tag in VOID:
            return
        closed = CLOSES.get(tag, {"p"} if tag in SECTIONS else ())
        while self.tags[self.open[-1]] in closed:
            self.open.pop()
        named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        self.parent.append(self.open[-1])
        self.tags.append(tag)
        self.tokens.append({tag, *re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", named).lower())})
        self.link_chars.append(0)
        self.open.append(len(self.parent) - 1)

    def handle_startendtag(self, tag, attrs):
        if tag in VOID:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
        elif tag in self.hidden:
            while self.hidden.pop() != tag:
                pass
        elif tag not in HIDDEN and (not self.hidden or any(self.tags[i] == tag for i in self.open)):
            self.hidden.clear()  # the end of a block is also that of a hidden element left open in it
            self.fresh = True
            for i in range(len(self.open) - 1, 0, -1):
                if self.tags[self.open[i]] == tag:
                    del self.open[i:]
                    break

    def handle_data(self, data):
        if self.hidden == ["head"] and data.strip():
            self.hidden.clear()
        if self.hidden:
            return
        if self.fresh or not self.blocks:
            self.blocks.append((self.open[-1], []))
            self.fresh = False
        self.blocks[-1][1].append(data)
        if self.links:
            self.link_chars[self.open[-1]] += len(data)

    def features(self) -> np.ndarray:
        """A row for each node: numbers, then its own and its ancestors' tokens."""
        n = len(self.parent)
        chars, links, below, depth = np.zeros(n), np.array(self.link_chars, dtype=float), np.ones(n), np.zeros(n)
        full, siblings, place, alike = np.zeros(n), np.zeros(n), np.zeros(n), np.zeros(n)
        for node, pieces in self.blocks:
            chars[node] += sum(map(len, pieces))
        own = chars.copy()
        children: dict[int, list[int]] = {}
        x = np.zeros((n, _NUMBERS + 2 * TOKEN_PLACES), dtype=np.float32)
        for i in range(1, n):
            up = self.parent[i]
            depth[i] = depth[up] + 1
            children.setdefault(up, []).append(i)
            for token in self.tokens[i] - MARKS:
                x[i, _NUMBERS + crc32(token.encode()) % TOKEN_PLACES] = 1
            x[i, _NUMBERS + TOKEN_PLACES:] = np.maximum(x[up, _NUMBERS + TOKEN_PLACES:], x[up, _NUMBERS:_NUMBERS + TOKEN_PLACES])
        for i in range(n - 1, 0, -1):
            for total in (chars, links, below):
                total[self.parent[i]] += total[i]
            full[self.parent[i]] += own[i] > 80
        for same in children.values():
            siblings[same], place[same] = len(same), np.arange(len(same)) / len(same)
            tags = [self.tags[i] for i in same]
            count = Counter(tags)
            alike[same] = [count[t] for t in tags]
        x[:, :_NUMBERS] = np.column_stack([np.log1p(own), np.log1p(chars), chars / below, links / (chars + 1), chars / (chars[0] + 1),
                                           depth, np.log1p(siblings), place + full, np.log1p(alike)])
        return x

    def labels(self) -> np.ndarray | None:
        """Which nodes belong to the article, by the page's own marks; None if it has none."""
        inside = np.zeros(len(self.parent), dtype=bool)
        for i in range(1, len(inside)):
            starts = self.tags[i] in MARKS
            inside[i] = (inside[self.parent[i]] or starts) and not (self.tokens[i] & AROUND and not starts)
        return inside if inside.any() else None

    def text(self, odds: np.ndarray) -> str:
        """The text of the best consistent choice of nodes, given each one's log-odds.

        A node is before the article, in it, or left out of it; its children
        can be the same or one further, so nothing left out is entered again.
        Leaving something out of the article takes more than even odds, as
        headings and other short elements belong to what they stand in.
        """
        n = len(self.parent)
        gain = np.zeros((n, 3))
        gain[:, 1] = odds
        best = gain.copy()
        for i in range(n - 1, 0, -1):
            before, inside, out = best[i]
            best[self.parent[i]] += max(before, inside), max(inside, out - LEAVING), out
        state = np.zeros(n, dtype=int)
        for i in range(1, n):
            state[i] = (0 if best[i, 0] >= best[i, 1] else 1, 1 if best[i, 1] > best[i, 2] - LEAVING else 2, 2)[state[self.parent[i]]]
        parts = (re.sub(r"\s+", " ", "".join(pieces)).strip() for node, pieces in self.blocks if state[node] == 1)
        return " ".join(p for p in parts if p)


class BoostedTrees:
    """Gradient-boosted trees for yes-or-no labels; every tree asks one question a level."""

    def __init__(self, rounds: int = 40, depth: int = 4, rate: float = 0.3, cuts: int = 16):
        self.rounds, self.depth, self.rate, self.cuts = rounds, depth, rate, cuts
        self.start, self.trees = 0.0, []

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        share = np.clip(y.mean(), 0.01, 0.99)
        self.start = float(np.log(share / (1 - share)))
        questions = [(f, c) for f in range(x.shape[1]) for c in np.unique(np.quantile(x[:, f], np.linspace(0, 1, self.cuts)))[:-1]]
        answers = np.array([x[:, f] > c for f, c in questions])
        odds = np.full(len(y), self.start)
        for _ in range(self.rounds if len(questions) else 0):
            p = 1 / (1 + np.exp(-odds))
            slope, weight = y - p, p * (1 - p)
            leaf, asked = np.zeros(len(y), dtype=np.int64), []
            for _ in range(self.depth):
                value = np.zeros(len(questions))
                for part in np.unique(leaf):
                    rows = leaf == part
                    s, w = answers[:, rows] @ slope[rows], answers[:, rows] @ weight[rows]
                    value += s**2 / (w + 1) + (slope[rows].sum() - s) ** 2 / (weight[rows].sum() - w + 1)
                q = int(np.argmax(value))
                asked.append(questions[q])
                leaf = leaf * 2 + answers[q]
            leaves = 1 << self.depth
            values = self.rate * np.bincount(leaf, slope, leaves) / (np.bincount(leaf, weight, leaves) + 1)
            self.trees.append((asked, values))
            odds += values[leaf]
        return self

    def odds(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of yes for each row."""
        total = np.full(len(x), self.start)
        for asked, values in self.trees:
            leaf = np.zeros(len(x), dtype=np.int64)
            for feature, cut in asked:
                leaf = leaf * 2 + (x[:, feature] > cut)
            total += values[leaf]
        return total


def made_up_pages() -> list[str]:
    """Every layout with short and long articles."""
    words = "the river runs past old mills and quiet fields where nobody has worked for many years ".split()
    paragraph = lambda n: f"<p>{' '.join(words[i % len(words)] for i in range(n))}.</p>"
    heading = lambda level, n: f"<h{level}>{' '.join(words[1:1 + n])}</h{level}>"
    part = lambda n, k: "".join(heading(1 + (i > 0), 1 + (n + i) % 5) + paragraph(n) + paragraph(n // 2) for i in range(k))
    return [f"<html><body>{layout.replace('...', part(n, k))}</body></html>" for layout in LAYOUTS for n, k in ((12, 1), (40, 1), (30, 3), (45, 1), (90, 8))]


def train(pages: DataFrame, limit: int = SAMPLE_PAGES) -> BoostedTrees:
    """Trees that learned from at most ``limit`` pages (``url``, ``html``) with marked articles, and from made-up ones.

    The sample is chosen by a hash of the address; only its pages are sent to
    the driver.
    """
    marked = pages.where(F.col("html").rlike("(?i)<(article|main)[ >]"))
    urls = [r.url for r in marked.select("url").where("url is not null").distinct().orderBy(F.xxhash64("url"), "url").limit(limit).collect()]
    chosen = marked.where(F.col("url").isin(urls)).select("html").limit(limit).collect() if urls else []
    xs, ys = [np.zeros((1, _NUMBERS + 2 * TOKEN_PLACES), dtype=np.float32)], [np.zeros(1, dtype=bool)]
    for html in [*(r.html for r in chosen), *made_up_pages()]:
        page = PageTree(html)
        labels = page.labels()
        if labels is not None:
            xs.append(page.features())
            ys.append(labels)
    return BoostedTrees().fit(np.concatenate(xs), np.concatenate(ys))


def with_main_text(pages: DataFrame, trees: BoostedTrees) -> DataFrame:
    """``pages`` with ``text``, the main text of the column ``html``, in place of it.

    Character references are decoded, white space inside a block becomes one
    blank, and blocks are joined by a blank. Null and empty pages, and pages
    without an article, give an empty text. A column named ``text`` is
    replaced; all others pass through.
    """
    renamed = pages.withColumn("_html", F.col("html")).drop("text", "html")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for at in range(0, batch.num_rows, 100):
                parsed = [PageTree(html or "") for html in batch["_html"][at:at + 100].to_pylist()]
                features = [p.features() for p in parsed]
                odds = np.split(trees.odds(np.concatenate(features)), np.cumsum([len(f) for f in features])[:-1])
                texts += [page.text(o) for page, o in zip(parsed, odds)]
            yield batch.drop_columns(["_html"]).append_column("text", pa.array(texts, pa.string()))

    return renamed.mapInArrow(extract, renamed.drop("_html").schema.add("text", "string"))
