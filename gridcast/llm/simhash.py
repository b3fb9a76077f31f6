"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

A fingerprint has one bit for each bit of the 64-bit hashes of a text's word shingles: set where it is
set in over half of them. Fingerprints within ``max_distance`` bits are linked, and linked documents
form groups.

* Equal fingerprints are merged first, so copies cost one row.
* Each fingerprint is dealt to buckets by some of its bits, chosen so that any two within the distance
  share a bucket (two levels of the pigeonhole principle). A bucket too large for one task is cut into
  pieces, and every pair of pieces meets in a task of its own.
* Inside a bucket, fingerprints are sorted by Gray rank, where neighbours differ in few bits. Runs of
  neighbours form nodes holding the bits all members share, runs of nodes form upper nodes, and a query
  drops a whole node once the differences added up along its path exceed the distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.common import written
from gridcast.llm.components import connected_components
from gridcast.session import ship_package

HASH_SEED = 42
LEAF, FANOUT = 16, 8
# Fingerprints of one bucket that a task compares; larger buckets are cut into pieces of this size.
PIECE = 8192
_CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a whole text; 0 without words. ASCII capitals count as small letters."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)
    grams = map(b" ".join, zip(*(islice(words, k, None) for k in range(shingle_words))))
    n = len(words) - shingle_words + 1
    votes = np.zeros(64, np.int64)
    while len(part := np.fromiter((xxhash.xxh64_intdigest(g, HASH_SEED) for g in islice(grams, _CHUNK)), np.uint64)):
        bits = np.unpackbits(part.astype(">u8").view(np.uint8)).reshape(-1, 64)
        votes += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fp``, the fingerprint's 64 bits as a signed integer."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fps = np.array([fingerprint(t.as_py(), shingle_words) for t in b.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(fps.view(np.int64))], ["doc_id", "fp"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, f"doc_id {id_type}, fp bigint")


def gray_rank(fps: np.ndarray) -> np.ndarray:
    """Position of each 64-bit pattern in the reflected Gray code."""
    rank = fps.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Fingerprints in Gray order under a hierarchy of nodes, each holding the bits its members share."""

    def __init__(self, fps: np.ndarray):
        self.order = np.argsort(gray_rank(fps), kind="stable")
        self.fps = fps[self.order]
        full = np.uint64(0xFFFFFFFFFFFFFFFF)
        ones, zeros, size = self.fps, ~self.fps, LEAF
        levels = []
        while True:
            starts = np.arange(0, len(ones), size)
            ones, zeros = np.bitwise_and.reduceat(ones, starts), np.bitwise_and.reduceat(zeros, starts)
            levels.append((ones, ones | zeros))
            if len(starts) <= FANOUT:
                break
            size = FANOUT
        self.levels = levels[::-1]
        # A node keeps only the shared bits that its parent does not already hold.
        self.own = []
        for depth, (pattern, mask) in enumerate(self.levels):
            above = np.repeat(self.levels[depth - 1][1], FANOUT)[: len(mask)] if depth else np.zeros(len(mask), np.uint64)
            self.own.append((pattern, mask & (above ^ full)))

    def search(self, queries: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
        """Index pairs (query, member) within the distance."""
        top = len(self.own[0][0])
        q = np.repeat(np.arange(len(queries)), top)
        node = np.tile(np.arange(top), len(queries))
        diff = np.zeros(len(q), np.int64)
        for depth, (pattern, mask) in enumerate(self.own):
            diff = diff + np.bitwise_count((queries[q] ^ pattern[node]) & mask[node])
            near = diff <= max_distance
            q, node, diff = q[near], node[near], diff[near]
            last = depth == len(self.own) - 1
            fan, n_below = (LEAF, len(self.fps)) if last else (FANOUT, len(self.own[depth + 1][0]))
            node = (node[:, None] * fan + np.arange(fan)).ravel()
            q, diff = np.repeat(q, fan), np.repeat(diff, fan)
            there = node < n_below
            q, node, diff = q[there], node[there], diff[there]
        near = np.bitwise_count(queries[q] ^ self.fps[node]) <= max_distance
        return q[near], self.order[node[near]]


def near_links(fps: np.ndarray, max_distance: int) -> np.ndarray:
    """For each of some distinct fingerprints, the least of those it is connected to within the distance."""
    fps = np.sort(fps)
    index = GrayIndex(fps)
    root = np.arange(len(fps))
    step = 512
    pairs = [index.search(fps[k : k + step], max_distance) for k in range(0, len(fps), step)]
    for k, (q, m) in enumerate(pairs):
        keep = q + k * step < m
        pairs[k] = (q[keep] + k * step, m[keep])
    a, b = (np.concatenate([p[i] for p in pairs]) for i in (0, 1))
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
        if np.array_equal(before, root):
            break
    linked = root != np.arange(len(fps))
    return np.stack([fps[linked], fps[root[linked]]])


def bucket_masks(max_distance: int) -> list[int]:
    """Bit masks such that two fingerprints within the distance agree on at least one of them.

    The 64 bits are cut into one part more than bits may differ, so some part is equal; the rest is
    cut the same way again, so some part of it is equal too.
    """
    def parts(bits: list[int]) -> list[list[int]]:
        return [bits[k :: max_distance + 1] for k in range(max_distance + 1)]

    masks = []
    for first in parts(list(range(64))):
        rest = [b for b in range(64) if b not in first]
        masks += [sum(1 << b for b in first + second) for second in parts(rest)]
    return masks


def fingerprint_links(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Links ``src``, ``dst`` that connect all of the distinct fingerprints ``fp`` within the distance."""
    ship_package(distinct.sparkSession)
    masks = [m - (1 << 64) if m >> 63 else m for m in bucket_masks(max_distance)]
    dealt = distinct.select(
        "fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m).cast("long")) for m in masks])).alias("mask", "shared")
    )
    shared = dealt.groupBy("mask", "shared").agg(F.count("*").alias("n")).where("n > 1")
    pieces = F.ceil(F.col("n") / PIECE).cast("int")
    own = F.pmod(F.xxhash64("fp"), F.col("pieces")).cast("int")
    met = (
        dealt.join(shared, ["mask", "shared"])
        .withColumn("pieces", pieces)
        .withColumn("own", own)
        .select(
            "fp", "mask", "shared",
            F.explode(F.transform(F.sequence(F.lit(0), F.col("pieces") - 1),
                                  lambda i: F.struct(F.least(i, "own").alias("a"), F.greatest(i, "own").alias("b")))).alias("piece"),
        )
    )

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by bucket; a bucket may go on in the next batch."""
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            key = held[["mask", "shared", "a", "b"]].to_numpy()
            cuts = np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1
            if len(cuts):
                yield from linked(held.fp.to_numpy()[: cuts[-1]], cuts)
                held = held.iloc[cuts[-1] :]
        if held is not None and len(held):
            yield from linked(held.fp.to_numpy(), np.array([len(held)]))

    def linked(fps: np.ndarray, ends: np.ndarray) -> Iterator[pd.DataFrame]:
        out = [near_links(part.view(np.uint64), max_distance) for part in np.split(fps, ends[:-1]) if len(part) > 1]
        if out:
            src, dst = np.concatenate(out, axis=1).view(np.int64)
            yield pd.DataFrame({"src": src, "dst": dst})

    keys = ["mask", "shared", "a", "b"]
    return (
        met.select("fp", "mask", "shared", "piece.a", "piece.b")
        .repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInPandas(link, "src bigint, dst bigint")
        .distinct()
    )


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the least doc_id of its group.

    Texts that are NULL or blank share the fingerprint zero. A repeated doc_id keeps its rows.
    """
    fps = written(fingerprints(docs, shingle_words), "fingerprints")
    distinct = fps.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    links = written(fingerprint_links(distinct.select("fp"), max_distance), "fingerprint-links")
    roots = connected_components(links).withColumnsRenamed({"node": "fp"})
    known = distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    least = known.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = known.join(least, "root").select("fp", "component_id")
    return fps.join(groups, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """One document of every group, the one with the least doc_id, with all of its columns.

    Rows that repeat a doc_id stand for one document, of which the first row by text stays.
    """
    groups = near_duplicate_groups(docs.select("doc_id", "text"), shingle_words, max_distance)
    firsts = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    packed = docs.select(docs["doc_id"].alias("id"), docs["text"].alias("text"), F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    first = F.row_number().over(Window.partitionBy("id").orderBy("text"))
    led = packed.join(firsts.withColumnRenamed("doc_id", "id"), "id", "left_semi")
    return led.withColumn("nth", first).where("nth = 1").select("row.*")
