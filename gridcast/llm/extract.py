"""Main text of web pages: flat text blocks, classified by their length, their links and their neighbours.

A page is cut into blocks at block-level tags. Each block is described by its number of words and its share
of linked words, by those of the blocks before and after it, and by whether its surroundings name
themselves as content or as something beside it. A decision tree, trained on the small table
``block_labels.csv`` next to this module, tells text from the rest.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Iterator
from html import unescape
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.session import ship_package

FEATURES = (
    "words", "link_density", "words_before", "link_density_before", "words_after", "link_density_after",
    "in_content", "in_margin",
)
LABELS = Path(__file__).with_name("block_labels.csv")

BLOCK_TAGS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
# Elements whose surroundings matter to the blocks inside them.
NESTING_TAGS = frozenset("article aside body dialog div dl fieldset figure footer form header main menu nav ol section table td ul".split())
HIDDEN_TAGS = frozenset("script style noscript template textarea select button title svg math iframe object audio video canvas".split())
SPACING_TAGS = frozenset("br td th img wbr option".split())
MARGIN_TAGS = frozenset("nav footer aside form menu dialog".split())
CONTENT_NAMES = frozenset("article content main post entry story".split())
MARGIN_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notification popup promo "
    "promotion related replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# What stands beside the text even where it makes up most of a page.
ALWAYS_MARGIN = frozenset("comment comments consent cookie cookies disqus footer gdpr nav replies".split())
_TAG = re.compile(r"(/?)([a-zA-Z][^\s/>]*)")
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_WORDS = re.compile(r"[a-z]+")


def _tag_end(html: str, start: int) -> int:
    """Place of the ``>`` that closes a tag, skipping those in quotes."""
    end = html.find(">", start)
    while end >= 0:
        inside = html[start:end]
        if inside.count('"') % 2 == 0 or (close := html.find('"', end)) < 0:
            return end
        end = html.find(">", close)
    return html.find(">", start)


class Margin:
    """An element that seems to stand beside the content, with the words in it and those marked as content."""

    def __init__(self, always: bool):
        self.always, self.words, self.content_words = always, 0, 0


def _surroundings(tag: str, attributes: str, outer: tuple[bool, tuple[Margin, ...]]) -> tuple[bool, tuple[Margin, ...]]:
    """Whether the inside of an element is content, and the elements beside the content in which it lies."""
    content, margins = outer
    names = [_WORDS.findall(m.lower()) for m in _NAMES.findall(attributes)] if attributes else []
    found = {w for ws in names for before, w in zip([""] + ws, ws) if before not in ("has", "with", "no")}
    if tag in ("article", "main"):
        return True, margins
    if tag == "body":
        return outer
    if tag in MARGIN_TAGS or found & MARGIN_NAMES or (tag == "header" and not content):
        return content, (*margins, Margin(not ALWAYS_MARGIN.isdisjoint({tag, *found})))
    return content or bool(found & CONTENT_NAMES), margins


def page_blocks(html: str) -> list[tuple[str, float, bool, bool]]:
    """Text, share of linked words, and surroundings of every block that has text.

    Some sites wrap the whole page in a form, or in an element whose name sounds like a margin. Such an
    element counts as margin only if it holds at most half of the page's words or leaves marked content outside.
    """
    blocks, pieces, linked = [], [], 0
    stack: list[tuple[str, tuple[bool, tuple[Margin, ...]]]] = [("", (False, ()))]
    page = Margin(False)
    in_link, at, n = False, 0, len(html)

    def close() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            words, (content, margins) = len(text.split()), stack[-1][1]
            blocks.append((text, min(1.0, linked / words), content, margins))
            for m in (page, *margins):
                m.words += words
                m.content_words += words if content else 0
        pieces.clear()
        linked = 0

    while at < n:
        open_ = html.find("<", at)
        text = html[at : open_ if open_ >= 0 else n]
        if text:
            text = unescape(text)
            pieces.append(text)
            linked += in_link and len(text.split())
        if open_ < 0:
            break
        m = _TAG.match(html, open_ + 1)
        if not m:
            if html.startswith("<!--", open_):
                end = html.find("-->", open_ + 4)
                at = end + 3 if end >= 0 else n
            elif html[open_ + 1 : open_ + 2] in ("!", "?", "/"):
                end = html.find(">", open_)
                at = end + 1 if end >= 0 else n
            else:
                pieces.append("<")
                at = open_ + 1
            continue
        end = _tag_end(html, m.end())
        if end < 0:
            break
        closing, tag, attributes = m[1], m[2].lower(), html[m.end() : end]
        at = end + 1
        if tag in HIDDEN_TAGS:
            if not closing and not attributes.endswith("/"):
                over = re.compile(f"</{tag}[^>]*>", re.I).search(html, at)
                at = over.end() if over else n
        elif tag == "a":
            in_link = not closing
        elif tag in BLOCK_TAGS:
            close()
            in_link = False
        elif tag in SPACING_TAGS:
            pieces.append(" ")
        if tag in NESTING_TAGS:
            if not closing:
                stack.append((tag, _surroundings(tag, attributes, stack[-1][1])))
            elif any(t == tag for t, _ in stack):
                while stack.pop()[0] != tag:
                    pass
    close()

    def beside(m: Margin) -> bool:
        return m.always or 2 * m.words <= page.words or m.content_words < page.content_words

    return [(text, density, content, any(map(beside, margins))) for text, density, content, margins in blocks]


def block_features(blocks: list[tuple[str, float, bool, bool]]) -> np.ndarray:
    own = np.array([(len(t.split()), d) for t, d, _, _ in blocks], float).reshape(-1, 2)
    edge = np.zeros((1, 2))
    around = np.array([b[2:] for b in blocks], float).reshape(-1, 2)
    return np.hstack([own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge]), around])


def fit_tree(x: np.ndarray, y: np.ndarray, depth: int = 5) -> tuple | float:
    """A binary decision tree by least Gini impurity: (feature, threshold, below, above), or a leaf's mean."""
    if depth == 0 or len(set(y.tolist())) < 2:
        return float(y.mean())
    best = None
    for f in range(x.shape[1]):
        values = np.unique(x[:, f])
        for cut in (values[1:] + values[:-1]) / 2:
            low = x[:, f] <= cut
            impurity = sum(s.sum() * y[s].mean() * (1 - y[s].mean()) for s in (low, ~low))
            if best is None or impurity < best[0] - 1e-12:
                best = (impurity, f, cut, low)
    if best is None:
        return float(y.mean())
    _, f, cut, low = best
    return f, float(cut), fit_tree(x[low], y[low], depth - 1), fit_tree(x[~low], y[~low], depth - 1)


def is_text(tree: tuple | float, features: np.ndarray) -> bool:
    while isinstance(tree, tuple):
        f, cut, below, above = tree
        tree = below if features[f] <= cut else above
    return tree > 0.5


def trained_tree(path: Path = LABELS) -> tuple | float:
    with open(path, newline="") as f:
        rows = list(csv.DictReader(f))
    return fit_tree(np.array([[float(r[c]) for c in FEATURES] for r in rows]), np.array([float(r["is_text"]) for r in rows]))


def main_text(html: str | None, tree: tuple | float) -> str:
    """The text blocks of a page, two line feeds between them; empty for NULL."""
    blocks = page_blocks(html or "")
    if not blocks:
        return ""
    return "\n\n".join(b[0] for b, f in zip(blocks, block_features(blocks)) if is_text(tree, f))


def extract_text(pages: DataFrame, tree: tuple | float | None = None) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every page's whole HTML."""
    ship_package(pages.sparkSession)
    tree = trained_tree() if tree is None else tree

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"page_id": b.page_id, "url": b.url, "text": [main_text(h, tree) for h in b.html]})

    key = pages.schema["page_id"].dataType.simpleString()
    out = pages.select("page_id", F.col("url").cast("string"), F.col("html").cast("string")).mapInPandas(
        run, f"page_id {key}, url string, text string"
    )
    return out.withColumn("n_chars", F.char_length("text").cast("long"))
