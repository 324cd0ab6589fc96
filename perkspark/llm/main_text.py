"""Extract the main text of web pages with a linear-chain conditional random field.

A page is a chain of leaf blocks: runs of text between block-level tags. Tags and class names of
the blocks around it, and the look of its text, say how likely a block belongs to the article;
transition weights say how likely such blocks follow each other. Viterbi's algorithm then finds
the best labelling of the whole page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import cache
from html.parser import HTMLParser
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkspark.llm.common import table

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup "
                   "time tt u var wbr".split())
HIDDEN = frozenset("script style title noscript template textarea select option button svg iframe object".split())
NAME = re.compile(r"[a-z]+")


class Blocks(HTMLParser):
    """Collects a page's leaf blocks as (features, text)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, frozenset[str]]] = []
        # How many open elements have each tag and each feature, and the open tags that aren't inline.
        self.tags: Counter[str] = Counter()
        self.around: Counter[str] = Counter()
        self.outer: list[str] = []
        self.blocks: list[tuple[list[str], str]] = []
        self.text: list[str] = []
        self.linked = self.hidden = 0

    def finish_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            leaf = self.outer[-1] if self.outer else "none"
            links = min(self.linked * 4 // max(len(text), 1), 3)
            self.blocks.append((["bias", f"leaf={leaf}", f"links={links}", f"size={min(len(text).bit_length(), 9)}",
                                 f"sentence={text[-1] in '.!?'}", *self.around], text))
        self.text, self.linked = [], 0

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.text.append(" ")
        if tag in VOID:
            if tag == "hr":
                self.finish_block()
            return
        if tag not in INLINE:
            self.finish_block()
            if self.stack and self.stack[-1][0] == tag and tag in ("p", "li", "tr", "td", "th", "dt", "dd", "option"):
                self.pop()
        names = {f"tag={tag}"} if tag not in INLINE else set()
        for name, value in attrs:
            if name in ("class", "id", "role") and value:
                # Beginnings, so that "commentlist" counts as "comment".
                names |= {f"name={n[:6].rstrip('s')}" for n in NAME.findall(value.lower())}
        self.hidden += tag in HIDDEN
        self.stack.append((tag, frozenset(names)))
        self.tags[tag] += 1
        self.around.update(names)
        if tag not in INLINE:
            self.outer.append(tag)

    def handle_startendtag(self, tag, attrs):
        if tag in VOID:
            self.handle_starttag(tag, attrs)

    def pop(self) -> None:
        tag, names = self.stack.pop()
        self.hidden -= tag in HIDDEN
        self.tags[tag] -= 1
        if tag not in INLINE:
            self.outer.pop()
        for n in names:
            self.around[n] -= 1
            if not self.around[n]:
                del self.around[n]

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.finish_block()
        if self.tags[tag]:
            while self.stack[-1][0] != tag:
                self.pop()
            self.pop()

    def handle_data(self, data):
        if not self.hidden:
            self.text.append(data)
            if self.tags["a"]:
                self.linked += len(data)


def leaf_blocks(html: str | None) -> list[tuple[list[str], str]]:
    parser = Blocks()
    parser.feed(html or "")
    parser.close()
    parser.finish_block()
    return parser.blocks


#: Containers of labelled pages: (tag, class). Text in the first kind is the article, in the second it isn't.
ARTICLE = [("article", ""), ("main", ""), ("div", "content"), ("div", "article body"), ("section", "post entry"), ("div", "")]
OTHER = [("nav", ""), ("div", "menu"), ("ul", "nav"), ("header", ""), ("div", "header"), ("footer", ""), ("div", "footer"),
         ("aside", ""), ("div", "sidebar"), ("div", "widget related"), ("div", "cookie notice"), ("div", "banner consent"),
         ("div", "ad"), ("div", "advert sponsored"), ("div", "promo"), ("form", ""), ("div", "newsletter signup"),
         ("section", "comments"), ("div", "comment"), ("ol", "commentlist"), ("ul", "comments"), ("div", "discussion"), ("div", "reply"), ("div", "disqus"),
         ("div", "respond"), ("div", "share social"), ("div", "breadcrumb")]


@cache
def labelled_pages() -> list[tuple[str, list[int]]]:
    """Small labelled pages: every article container with every other one before, inside or after it."""
    words = "they walked along the river and spoke about work that had to be done before winter came"
    prose = lambda times: (words + ", ").capitalize() * times + "so it was."
    pages = []
    for n, ((tag, name), (other, label)) in enumerate(product(ARTICLE, OTHER)):
        # Every container meets all forms of text.
        i = n + n // len(OTHER)
        link = f'<a href="/x">{words[:9 + i % 20]}</a>'
        forms = [f"<p>{prose(1 + i % 2)}</p>", prose(1 + i % 2), f"<li>{link}</li>", f"<li>{prose(1)}</li>", f"<p>{prose(1)}</p>"]
        head, foot = '<nav><ul><li><a href="/">Home</a></li></ul></nav>', "<footer>All rights reserved.</footer>" + "Top" * (i % 4 == 0)
        # Articles also hold lists, quotes and tables, with items from one word to several sentences.
        part = (words[:3 + i * 7 % 80], prose(1 + i % 3))[i // 5 % 2]
        parts = [f"<p>{part}</p>", f"<ul><li>{part}</li></ul>", f"<ol><li>{part}</li></ol>", f"<blockquote>{part}</blockquote>",
                 f"<table><tr><td>{part}</td></tr></table>"][i % 5]
        body = [f"<h1>{words[:40]}</h1>", f"<p>{prose(1 + i % 4)}</p>", parts, f"<p>{prose(2)}</p>"]
        for place in (n % 2, 2, 3):
            noise = f'<{other} class="{label}">{forms[(i + place) % 5]}</{other}>'
            inner = body[:3] + [noise] * (place == 1) + body[3:] + [noise] * (place == 3)
            pages.append((head + noise * (place == 0) + f'<{tag} class="{name}">{"".join(inner)}</{tag}>' + noise * (place == 2) + foot,
                          [0] + [0] * (place == 0) + [1] * 3 + [0] * (place == 1) + [1] + [0] * (place >= 2) + [0] * (1 + (i % 4 == 0))))
    return pages


class Tagger:
    """A two-label chain model: feature weights for the label 1, and weights of label pairs."""

    def __init__(self, weights: dict[str, float], pairs: np.ndarray):
        self.weights, self.pairs = weights, pairs

    def labels(self, features: list[list[str]]) -> list[int]:
        """The most likely labels, by Viterbi's algorithm."""
        (aa, ab), (ba, bb) = self.pairs.tolist()
        no, yes, back = 0.0, 0.0, []
        for i, f in enumerate(features):
            score = sum(self.weights.get(x, 0.0) for x in f)
            if i:
                back.append((int(no + aa < yes + ba), int(no + ab < yes + bb)))
                no, yes = max(no + aa, yes + ba), max(no + ab, yes + bb)
            yes += score
        out = [int(yes > no)]
        for step in reversed(back):
            out.append(step[out[-1]])
        return out[::-1] if features else []


def train_tagger(pages: list[tuple[str, list[int]]], rounds: int = 60, rate: float = 1.0, shrink: float = 1e-4) -> Tagger:
    """Fits the model to labelled pages: gradients from the forward-backward recursion."""
    chains = [([f for f, _ in leaf_blocks(html)], np.array(labels)) for html, labels in pages]
    names = {n: i for i, n in enumerate(sorted({n for fs, _ in chains for f in fs for n in f}))}
    chains = [([[names[n] for n in f] for f in fs], y) for fs, y in chains]
    w, pairs = np.zeros(len(names)), np.zeros((2, 2))
    seen_w, seen_p = np.full(len(names), 1e-6), np.full((2, 2), 1e-6)
    for _ in range(rounds):
        grad_w, grad_p = -shrink * len(chains) * w, -shrink * len(chains) * pairs
        for fs, y in chains:
            unary = np.array([[0.0, w[f].sum()] for f in fs])
            n = len(fs)
            ahead, behind = np.zeros((n, 2)), np.zeros((n, 2))
            ahead[0] = unary[0]
            for i in range(1, n):
                ahead[i] = unary[i] + np.logaddexp(ahead[i - 1, 0] + pairs[0], ahead[i - 1, 1] + pairs[1])
                j = n - 1 - i
                to = unary[j + 1] + behind[j + 1]
                behind[j] = np.logaddexp(pairs[:, 0] + to[0], pairs[:, 1] + to[1])
            total = np.logaddexp(*ahead[-1])
            chance = np.exp(ahead + behind - total)[:, 1]
            for i, f in enumerate(fs):
                grad_w[f] += y[i] - chance[i]
                if i:
                    both = ahead[i - 1][:, None] + pairs + (unary[i] + behind[i])[None, :] - total
                    grad_p -= np.exp(both)
                    grad_p[y[i - 1], y[i]] += 1
        seen_w += grad_w ** 2
        seen_p += grad_p ** 2
        w += rate * grad_w / np.sqrt(seen_w)
        pairs += rate * grad_p / np.sqrt(seen_p)
    return Tagger({n: float(w[i]) for n, i in names.items()}, pairs)


def extract_main_text(pages: DataFrame, tagger: Tagger) -> DataFrame:
    """``pages`` (a column ``html``, any others) with ``text``, the article's blocks joined by spaces.

    Pages are read whole. Null and empty pages, and pages without an article, have an empty text.
    """
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out = []
            for html in batch:
                blocks = leaf_blocks(html)
                kept = tagger.labels([f for f, _ in blocks])
                out.append(" ".join(t for (_, t), k in zip(blocks, kept, strict=True) if k))
            yield pd.Series(out, dtype=object)

    return pages.withColumn("text", extract("html"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", "html")
    found = extract_main_text(pages, train_tagger(labelled_pages()))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
