"""Benchmark decontamination: an inverted index of the test items, searched with every passage of every document.

The items are indexed with BM25 impacts in blocks that know their largest impact, and overlapping
passages of the documents are the queries. Block-max WAND returns every item scoring above its
threshold, which is set so low that no item with enough overlap can miss it; the overlap of word
shingles, and of the answer where an item has one, then decides.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from math import ceil, floor, log
from uuid import uuid4

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.session import ship_package

WORD = re.compile(r"\w+")
# Characters of test items that go into one index; more items are searched in several passes.
INDEX_CHARS = 4_000_000
K1, B = 1.2, 0.75
BLOCK = 8
_SLACK = 1e-6


def words_of(text: str | None) -> list[str]:
    """Words without case and punctuation."""
    return WORD.findall((text or "").lower())


def shingles(words: list[str], size: int) -> list[str]:
    return [" ".join(words[k : k + size]) for k in range(max(1, len(words) - size + 1))] if words else []


class ItemIndex:
    """Test items under their words, with BM25 impacts scaled so that every item's threshold is 1.

    ``frequency`` holds how often words occur in texts like those searched. It decides which words start
    a search, and so its speed but never its results.
    """

    def __init__(self, items: list[tuple], shingle_words: int, min_overlap: float, frequency: Counter):
        self.shingle_words, self.min_overlap = shingle_words, min_overlap
        read = [(i, words_of(t), words_of(a)) for i, t, a in items]
        self.items = [x for x in read if x[1]]
        self.shingles = [shingles(w, shingle_words) for _, w, _ in self.items]
        self.longest = max((len(w) + len(a) for _, w, a in self.items), default=0)
        n = len(self.items)
        seen = Counter(t for _, w, _ in self.items for t in set(w))
        mean = sum(len(w) for _, w, _ in self.items) / max(1, n)
        self.impacts: dict[str, dict[int, float]] = defaultdict(dict)
        for k, (_, w, _) in enumerate(self.items):
            norm = K1 * (1 - B + B * len(w) / mean)
            impact = {t: log(1 + (n - seen[t] + 0.5) / (seen[t] + 0.5)) * f * (K1 + 1) / (f + norm) for t, f in Counter(w).items()}
            # Every missing word breaks a shingle of its own, so this many may be missing at most.
            missing = floor((1 - min_overlap) * len(self.shingles[k]) + _SLACK)
            least = sum(sorted(impact.values(), reverse=True)[missing:])
            for t, x in impact.items():
                self.impacts[t][k] = x / least if least else 1.0
        # The largest impact of each word in every block of neighbouring items.
        self.blocks: dict[str, dict[int, float]] = defaultdict(dict)
        for t, found in self.impacts.items():
            for k, x in found.items():
                self.blocks[t][k // BLOCK] = max(x, self.blocks[t].get(k // BLOCK, 0.0))
        # Frequent words that cannot lift any item to its threshold on their own never start a search.
        load, self.starters = [0.0] * n, set()
        for t in sorted(self.impacts, key=lambda t: (-frequency[t], -seen[t], len(t), t)):
            if all(load[k] + x < 1 - _SLACK for k, x in self.impacts[t].items()):
                for k, x in self.impacts[t].items():
                    load[k] += x
            else:
                self.starters.add(t)

    def search(self, terms: set[str]) -> list[tuple[int, float]]:
        """Every item whose BM25 score reaches its threshold, by block-max WAND.

        Only items under a starting word can reach it. They are visited in order; a block whose
        maxima add up to less than the threshold is left as a whole.
        """
        found, low_block = [], -1
        known = [t for t in terms if t in self.impacts]
        for item in sorted({k for t in terms & self.starters for k in self.impacts[t]}):
            block = item // BLOCK
            if block == low_block:
                continue
            if sum(self.blocks[t].get(block, 0.0) for t in known) < 1 - _SLACK:
                low_block = block
                continue
            score = sum(self.impacts[t].get(item, 0.0) for t in known)
            if score >= 1 - _SLACK:
                found.append((item, score))
        return found

    def leaks(self, text: str | None) -> dict[int, tuple[float, float, int]]:
        """The items found in a text: overlap, score and first word of the passage."""
        words = words_of(text)
        if not words or not self.items:
            return {}
        # An item is measured in windows of twice its own length, so what other items are there does not matter.
        # Passages are three times as long as the longest item and start one length apart: each window lies whole in one.
        step = self.longest
        starts = np.flatnonzero(np.fromiter(map(self.starters.__contains__, words), bool, len(words))) // step
        out: dict[int, tuple[float, float, int]] = {}
        for k in sorted({int(s) - back for s in np.unique(starts) for back in range(3) if s >= back}):
            passage = words[k * step : (k + 3) * step]
            grams: dict[int, set[str]] = {}
            for item, _ in self.search(set(passage)):
                size = min(self.shingle_words, len(self.items[item][1]))
                if size not in grams:
                    grams[size] = set(shingles(passage, size))
                if self._overlap(item, grams[size]) >= self.min_overlap:
                    hits = self._windows(item, words, k * step, k * step + len(passage))
                    out[item] = max([out.get(item, (0.0, 0.0, 0)), *hits])
        return {item: hit for item, hit in out.items() if hit[0]}

    def _overlap(self, item: int, grams: set[str]) -> float:
        return sum(map(grams.__contains__, self.shingles[item])) / len(self.shingles[item])

    def _windows(self, item: int, words: list[str], start: int, end: int) -> Iterator[tuple[float, float, int]]:
        """Overlap, score and first word of the item's windows that hold enough of it between two places of a text."""
        _, own, answer = self.items[item]
        length, size = len(own) + len(answer), min(self.shingle_words, len(own))
        for first in range(max(0, start // length - 1) * length, end, length):
            window = words[first : first + 2 * length]
            overlap = self._overlap(item, set(shingles(window, size)))
            if overlap >= self.min_overlap and (not answer or f" {' '.join(answer)} " in f" {' '.join(window)} "):
                yield overlap, sum(self.impacts[t].get(item, 0.0) for t in set(window) if t in self.impacts), first


# The index that this worker used last, under the name of its items.
_LAST_INDEX: dict[str, ItemIndex] = {}


def shared_index(name: str, items: list[tuple], shingle_words: int, min_overlap: float, texts: Iterable[str | None]) -> ItemIndex:
    """One index for all tasks of a worker. Word frequencies come from ``texts``, some of those to be searched."""
    if name not in _LAST_INDEX:
        _LAST_INDEX.clear()
        _LAST_INDEX[name] = ItemIndex(items, shingle_words, min_overlap, Counter(w for t in texts for w in words_of(t)))
    return _LAST_INDEX[name]


def benchmark_leaks(docs: DataFrame, items: DataFrame, shingle_words: int = 5, min_overlap: float = 0.8) -> DataFrame:
    """One row for each document and test item it contains, over whole texts.

    ``items`` has ``item_id``, ``text`` and, if the answers are apart, ``answer``, which must then lie in
    the same passage. ``overlap`` is the share of the item's shingles found in one passage of twice the item's
    length. NULL or empty texts and items match nothing; repeated rows match each on their own.
    """
    ship_package(docs.sparkSession)
    answer = F.col("answer").cast("string") if "answer" in items.columns else F.lit(None).cast("string")
    items = items.select("item_id", F.col("text").cast("string").alias("text"), answer.alias("answer")).distinct()
    chars = items.agg(F.sum(F.length(F.concat_ws(" ", "text", "answer")))).first()[0] or 0
    n_blocks = max(1, ceil(chars / INDEX_CHARS))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    item_type = items.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, item_id {item_type}, overlap double, score double, first_word bigint"
    out = None
    for block in range(n_blocks):
        mine = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block)
        rows = [tuple(r) for r in mine.orderBy("item_id", "text").collect()]
        shared = docs.sparkSession.sparkContext.broadcast(rows)

        def search(batches: Iterator[pd.DataFrame], shared=shared, name=uuid4().hex) -> Iterator[pd.DataFrame]:
            for batch in batches:
                index = shared_index(name, shared.value, shingle_words, min_overlap, batch.text[:200])
                found = [
                    (d, index.items[k][0], *hit)
                    for d, t in zip(batch.doc_id, batch.text)
                    for k, hit in index.leaks(t).items()
                ]
                yield pd.DataFrame(found, columns=["doc_id", "item_id", "overlap", "score", "first_word"])

        part = docs.select("doc_id", F.col("text").cast("string")).mapInPandas(search, schema)
        out = part if out is None else out.unionByName(part)
    return out


def drop_leaks(docs: DataFrame, items: DataFrame, shingle_words: int = 5, min_overlap: float = 0.8) -> DataFrame:
    """The documents that contain none of the test items, with all of their columns."""
    leaks = benchmark_leaks(docs, items, shingle_words, min_overlap).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)
