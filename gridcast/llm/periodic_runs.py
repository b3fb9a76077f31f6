"""Runs of repeating words: stretches that say the same words over and over.

A run is a stretch of words with a smallest period, repeated at least ``min_repeats`` times, that no
neighbouring word extends. Every run is built from its Lyndon roots, the least rotation of what repeats
under one of the two orders of the words. The first phase of Baier's suffix sorter groups the suffixes of a
text by the longest Lyndon word at their start, so it yields these roots directly, once for each order. Equal
roots next to each other are chained, and comparing the words around a chain extends it to the whole run.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.session import ship_package


def lyndon_groups(words: list[int]) -> tuple[list[int], list[int]]:
    """For every place, the length of the longest Lyndon word that starts there, and a number that places
    share exactly if these words are equal.

    Groups are handled from the highest down. A place whose group comes next gives its Lyndon word to the
    nearest lower place before it, which grows by that word and moves to a new group just above its old one;
    places that take more copies of the word move higher.
    """
    n = len(words)
    places: dict[int, set[int]] = {}
    for i, w in enumerate(words):
        places.setdefault(w, set()).add(i)
    order = sorted(places)
    number = {w: g for g, w in enumerate(order)}
    members, size = [places[w] for w in order], [1] * len(order)
    # Groups are linked both ways; the highest has none above it.
    below, above = list(range(-1, len(order) - 1)), list(range(1, len(order) + 1))
    group = [number[w] for w in words]
    # Leads from handled places to the nearest one before them that is not; other places lead to themselves.
    open_place = list(range(n))

    def nearest_open(i: int) -> int:
        j = i
        while j >= 0 and open_place[j] != j:
            j = open_place[j]
        while i >= 0 and open_place[i] != i:
            open_place[i], i = j, open_place[i]
        return j

    current = len(order) - 1
    while current >= 0:
        taken = members[current]
        for i in taken:
            open_place[i] = i - 1
        copies = Counter(map(nearest_open, taken))
        copies.pop(-1, None)
        moves: dict[tuple[int, int], list[int]] = {}
        for i, taking in copies.items():
            moves.setdefault((taking, group[i]), []).append(i)
        for taking, old in sorted(moves, reverse=True):
            moved = moves[taking, old]
            if len(moved) == len(members[old]):
                size[old] += taking * size[current]
                continue
            new = len(members)
            members[old].difference_update(moved)
            members.append(set(moved))
            size.append(size[old] + taking * size[current])
            below.append(old)
            above.append(above[old])
            below[above[old]] = new
            above[old] = new
            for i in moved:
                group[i] = new
        current = below[current]
    return [size[g] for g in group], group


def runs_in(words: np.ndarray, min_words: int, min_repeats: int) -> set[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs of at least ``min_words`` words and ``min_repeats`` periods."""
    n, runs = len(words), set()
    for ordered in (words, -words):
        size, group = map(np.array, lyndon_groups(ordered.tolist()))
        after = np.arange(n) + size
        again = after < n
        again[again] = group[after[again]] == group[again]
        follows = np.zeros(n, bool)
        follows[after[again]] = True
        for i in np.flatnonzero(again & ~follows).tolist():
            period = int(size[i])
            end = i + period
            while again[end]:
                end += period
            end += period
            if end - i + 2 * period - 2 < max(min_words, min_repeats * period):
                continue
            back = min(period, i)
            differ = np.flatnonzero(words[i - back : i] != words[i - back + period : i + period])
            start = i - back + (int(differ[-1]) + 1 if len(differ) else 0)
            ahead = min(period, n - end)
            differ = np.flatnonzero(words[end : end + ahead] != words[end - period : end - period + ahead])
            if not len(differ) and ahead == period:
                continue  # The run goes on; its roots under the other order reach its end.
            length = end + (int(differ[0]) if len(differ) else ahead) - start
            if length >= max(min_words, min_repeats * period):
                runs.add((start, length, period))
    return runs


def repeated_stretches(words: np.ndarray, min_words: int) -> Iterator[tuple[int, int]]:
    """Stretches of a text outside which no run can lie.

    In a run of three periods and ``3 * k`` words, any ``k`` words in a row stand there again one period
    before or after. So runs lie where every ``k`` words in a row are found twice in the text; equal hashes
    of different words only add to the stretches.
    """
    k = max(1, min_words // 3)
    if len(words) < max(min_words, k + 1):
        return
    hashes = np.zeros(len(words) - k + 1, np.uint64)
    for j in range(k):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + words[j : len(words) - k + 1 + j].astype(np.uint64)
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    twice = np.zeros(len(hashes) + 2, np.int8)
    twice[order[1:][same] + 1] = 1
    twice[order[:-1][same] + 1] = 1
    edges = np.flatnonzero(np.diff(twice)).reshape(-1, 2)
    for a, b in edges[edges[:, 1] - edges[:, 0] > min_words - k].tolist():
        yield a, b + k - 1


def periodic_runs(docs: DataFrame, min_words: int = 24, min_repeats: int = 3) -> DataFrame:
    """Every run of each whole text, and the text without the repeats.

    ``doc_id``, ``runs`` (``start`` as the number of a word from 0, ``length`` and ``period`` in words, by
    start and period) and ``text``: the words joined by one space, without those that some run holds after
    its first period. NULL and empty texts have no runs and an empty text; repeated rows are each answered.
    """
    if min_repeats < 3:
        raise ValueError("only runs of three periods and more hold two equal roots next to each other")
    ship_package(docs.sparkSession)
    fields = ["start", "length", "period"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            runs, ends, texts = [], [0], []
            for text in b.column(1):
                words = (text.as_py() or b"").split()
                numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
                codes = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
                found = sorted(
                    (a + start, length, period)
                    for a, z in repeated_stretches(codes, min_words)
                    for start, length, period in runs_in(codes[a:z], min_words, min_repeats)
                )
                if found:
                    keep = np.ones(len(words), bool)
                    for start, length, period in found:
                        keep[start + period : start + length] = False
                    words = compress(words, keep.tolist())
                runs += found
                ends.append(len(runs))
                texts.append(b" ".join(words))
            columns = np.array(runs, np.int64).reshape(-1, 3).T
            spans = pa.StructArray.from_arrays([pa.array(c) for c in columns], fields)
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spans)
            yield pa.RecordBatch.from_arrays([b.column(0), lists, pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "runs", "text"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").cast("binary")).mapInArrow(
        find, f"doc_id {id_type}, runs array<struct<start: long, length: long, period: long>>, text string"
    )


def summarise_runs(found: DataFrame) -> DataFrame:
    """Per document: ``n_runs``, the run that repeats most often (``start``, ``length``, ``period`` and
    ``exponent_milli``, all NULL without a run) and digests of all runs and of the text without repeats."""
    def more_repeats(a, b):
        gain = a["length"] * b["period"] - b["length"] * a["period"]
        return F.when(gain > 0, -1).when(gain < 0, 1).when(a["start"] != b["start"], F.signum(a["start"] - b["start"]).cast("int")).otherwise(
            F.signum(a["period"] - b["period"]).cast("int")
        )

    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = F.get(F.array_sort("runs", more_repeats), F.lit(0))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
    )
