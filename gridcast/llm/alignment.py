"""How the tokens of two vocabularies correspond, text by text and over a whole corpus.

Each token ends at some byte of the text. Where both vocabularies end a token at the same byte, the two id
lists are cut, which gives groups of tokens that cover the same bytes. Inside a group, two tokens are linked
if their bytes overlap. Both vocabularies end a token before a single space, so words align on their own, and
a word met before is looked up.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.byte_vocabulary import ByteVocabulary
from gridcast.llm.common import slices, written
from gridcast.llm.tokens import SPACE, share_model
from gridcast.session import ship_package

# Texts that do not fall into words with one space before each: other white space beside a space, or the
# character by which pieces mark a space.
UNEVEN = re.compile(rf" (?:\s|$)|^\s|{SPACE}")
# Words that a worker remembers, the longest of them, and the characters or links handled at once.
REMEMBERED, LONGEST, AT_ONCE = 300_000, 64, 1_000_000
# Counts of at most so many pairs are sent to the workers; the others are joined.
SENT_PAIRS = 500_000
UNALIGNED = "", b"", 0, 0


class Aligner:
    """Aligns the ids of a byte-level vocabulary, A, with those of a SentencePiece vocabulary, B."""

    def __init__(self, file_a: bytes, file_b: bytes):
        self.a = ByteVocabulary(file_a, specials=False)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=file_b)
        pieces = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces):
            raise ValueError("pieces that hold a space after another character do not end at words")
        self.bytes_a, self.size_b = self.a.token_bytes, len(pieces)
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(k) else p.replace(SPACE, " ").encode() for k, p in enumerate(pieces)]
        if len(self.bytes_a) * self.size_b > 1 << 32:
            raise ValueError("32 bits do not hold a pair of ids")
        self.sizes_a, self.sizes_b = np.array(list(map(len, self.bytes_a))), np.array(list(map(len, self.bytes_b)))
        self.starts_a = np.array([t.startswith(b" ") for t in self.bytes_a])
        self.starts_b = np.array([t.startswith(b" ") for t in self.bytes_b])
        # An id inside a group, at the end of its ids of A, and at its end.
        self.names, self.closing_a, self.closing_b = (
            np.array([f"{k}{mark}" for k in range(max(len(self.bytes_a), self.size_b))], object) for mark in ",|;"
        )
        self.known: dict[str, tuple[str, bytes, int, int]] = {}

    def align(self, text: str, a: np.ndarray, b: np.ndarray, words_a: np.ndarray, words_b: np.ndarray) -> list[tuple[str, bytes, int, int]] | None:
        """Align the ids of a text and cut the result at its words, whose first tokens are given.

        For each word: its groups as text (``a1,a2|b1;a3|b2``), its linked pairs as 32-bit numbers, and its
        tokens of A and of B. None if the tokens do not spell the text.
        """
        if b"".join(map(self.bytes_a.__getitem__, a)) != text.encode() or b"".join(map(self.bytes_b.__getitem__, b)) != text.encode():
            return None
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        index_a, index_b = (dict(zip(ends.tolist(), range(1, len(ends) + 1))) for ends in (ends_a, ends_b))
        common = sorted(index_a.keys() & index_b.keys())
        # Groups end before these tokens.
        cuts_a, cuts_b = np.array([index_a[e] for e in common]), np.array([index_b[e] for e in common])
        last_a, last_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
        last_a[cuts_a - 1], last_b[cuts_b - 1] = True, True
        # A group's ids of A stand before its ids of B.
        ids = np.empty(len(a) + len(b), object)
        ids[np.arange(len(a)) + np.append(0, cuts_b)[np.cumsum(last_a) - last_a]] = np.where(last_a, self.closing_a[a], self.names[a])
        ids[np.arange(len(b)) + cuts_a[np.cumsum(last_b) - last_b]] = np.where(last_b, self.closing_b[b], self.names[b])
        # Between two neighbouring ends, whichever vocabulary they belong to, lies one pair of overlapping tokens.
        ends = np.union1d(ends_a, ends_b)
        links = (a[np.searchsorted(ends_a, ends)].astype(np.uint32) * np.uint32(self.size_b) + b[np.searchsorted(ends_b, ends)].astype(np.uint32)).tobytes()
        stops_a, stops_b = np.append(words_a[1:], len(a)), np.append(words_b[1:], len(b))
        stops, past = (stops_a + stops_b).tolist(), (4 * np.searchsorted(ends, ends_a[stops_a - 1], "right")).tolist()
        counts = zip((stops_a - words_a).tolist(), (stops_b - words_b).tolist())
        ids = ids.tolist()
        return [
            ("".join(ids[i:j])[:-1], links[k:m], n_a, n_b)
            for i, j, k, m, (n_a, n_b) in zip([0, *stops], stops, [0, *past], past, counts)
        ]

    def whole(self, text: str) -> tuple[str, bytes, int, int]:
        """The alignment of a text with a space before it, without cutting it into words."""
        first = np.zeros(1, np.int64)
        found = self.align(" " + text, self.a.encode(" " + text), np.array(self.b.encode(text, num_threads=1)), first, first)
        return found[0] if found else UNALIGNED

    def learn(self, words: list[str]) -> dict[str, tuple[str, bytes, int, int]]:
        """Align words, each with a space before it. One call of each library encodes them all; a token that
        starts with a space starts a word."""
        text = " ".join(words)
        a, b = self.a.encode(" " + text), np.array(self.b.encode(text, num_threads=1))
        words_a, words_b = np.flatnonzero(self.starts_a[a]), np.flatnonzero(self.starts_b[b])
        found = self.align(" " + text, a, b, words_a, words_b) if len(words_a) == len(words_b) == len(words) else None
        return dict(zip(words, found)) if found else {w: self.whole(w) for w in words}

    def of_texts(self, texts: list[str]) -> list[tuple[str, bytes, int, int]]:
        """As ``align``, for each text with a space before it; nothing for an empty one."""
        words = [[] if UNEVEN.search(text) or not text else text.split(" ") for text in texts]
        found = [list(map(self.known.get, some)) for some in words]
        new = list({w for some, known in zip(words, found) if None in known for w, x in zip(some, known) if x is None})
        fresh = self.learn(new) if new else {}
        out = []
        for text, some, known in zip(texts, words, found):
            if not some:
                out.append(self.whole(text) if text else UNALIGNED)
                continue
            if None in known:
                known = [fresh[w] if x is None else x for w, x in zip(some, known)]
            groups, links, n_a, n_b = zip(*known)
            out.append(UNALIGNED if "" in groups else (";".join(groups), b"".join(links), sum(n_a), sum(n_b)))
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.known.update((w, x) for w, x in fresh.items() if len(w) <= LONGEST)
        return out


@lru_cache(maxsize=1)
def shared_aligner(file_a: bytes, file_b: bytes) -> Aligner:
    """One aligner, with the words it remembers, for all tasks of a worker."""
    return Aligner(file_a, file_b)


def align_tokens(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """The aligned tokens of every whole text: ``doc_id``, ``n_a``, ``n_b``, ``groups`` and ``links``.

    A encodes a space and the text by a byte-level vocabulary, B the text by a SentencePiece vocabulary that
    adds the space. ``groups`` lists the ids of both, such as ``a1,a2|b1;a3|b2,b3``; ``links`` holds each
    linked pair as the 32-bit number ``a * size of B + b``. Texts that are NULL, empty or not spelled by the
    tokens of both have no tokens. Repeated rows are each answered.
    """
    ship_package(docs.sparkSession)
    file_a, file_b = share_model(docs, path_a), share_model(docs, path_b)
    names = ["doc_id", "n_a", "n_b", "groups", "links"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = shared_aligner(file_a.value, file_b.value)
        for batch in batches:
            for part in slices(batch, [len(text.as_py() or "") for text in batch.column(1)], AT_ONCE):
                groups, links, n_a, n_b = zip(*aligner.of_texts([text or "" for text in part.column(1).to_pylist()]))
                columns = [pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(groups, pa.string()), pa.array(links, pa.binary())]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        run, f"doc_id {id_type}, n_a long, n_b long, groups string, links binary"
    )


def _few_links(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of the batches, with the linked pairs of their last column and how many each row has."""
    for batch in batches:
        for part in slices(batch, [len(x.as_buffer()) // 4 for x in batch.column(batch.num_columns - 1)], AT_ONCE):
            links = part.column(part.num_columns - 1).to_pylist()
            yield part, np.frombuffer(b"".join(links), np.uint32), np.array([len(x) // 4 for x in links], np.int64)


def count_pairs(aligned: DataFrame, size_b: int) -> DataFrame:
    """``pair``, ``n`` (links of the corpus between its two ids) and ``best``: no other pair with its id of B has more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, links, _ in _few_links(batches):
            pairs, n = np.unique(links, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(n)], ["pair", "n"])

    counts = aligned.select("links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    # A group is an id of B: no more pairs than ids of A, already counted.
    same_b = Window.partitionBy(F.col("pair") % size_b)
    return counts.withColumn("best", F.col("n") == F.max("n").over(same_b))


def score_links(aligned: DataFrame, size_b: int) -> DataFrame:
    """Add to each row of ``align_tokens`` what the corpus says about its links.

    ``n_links``; ``n_best``, the links whose pair is the most frequent one of its id of B, ties included; and
    ``count_sum``, the frequency of each link's pair, summed. ``links`` is dropped; other columns stay.
    """
    aligned = written(aligned.withColumn("link_row", F.monotonically_increasing_id()), "aligned")
    counts = written(count_pairs(aligned, size_b), "pairs")
    # No more than SENT_PAIRS pairs can each hold this share of all links.
    frequent = (counts.agg(F.sum("n")).first()[0] or 0) // SENT_PAIRS + 1
    sent = counts.where(F.col("n") >= frequent).toPandas().sort_values("pair")
    # A pair above all others ends the table, so that every search finds a place in it.
    table = aligned.sparkSession.sparkContext.broadcast(
        (np.append(sent["pair"].to_numpy(np.int64), 1 << 32), np.append(sent["n"].to_numpy(np.int64), 0), np.append(sent["best"].to_numpy(bool), False))
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = table.value
        for part, links, sizes in _few_links(batches):
            ends = np.append(0, np.cumsum(sizes))
            at = np.searchsorted(known, links)
            rare = known[at] != links

            def sums(values: np.ndarray) -> np.ndarray:
                return np.append(0, np.cumsum(values, dtype=np.int64))[ends]

            columns = [pa.array(x) for x in (sizes, np.diff(sums(best[at] & ~rare)), np.diff(sums(np.where(rare, 0, n[at]))))]
            rest = pa.ListArray.from_arrays(pa.array(sums(rare), pa.int32()), pa.array(links[rare].astype(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column(0), *columns, rest], ["link_row", "n_links", "n_best", "count_sum", "rare"])

    scored = written(
        aligned.select("link_row", "links").mapInArrow(score, "link_row long, n_links long, n_best long, count_sum long, rare array<long>"), "scored"
    )
    rest = (
        scored.select("link_row", F.explode("rare").alias("pair")).join(counts.where(F.col("n") < frequent), "pair")
        .groupBy("link_row").agg(F.sum(F.col("best").cast("long")).alias("more_best"), F.sum("n").alias("more_count"))
    )
    return (
        aligned.drop("links").join(scored.drop("rare"), "link_row").join(rest, "link_row", "left")
        .withColumn("n_best", F.col("n_best") + F.coalesce("more_best", F.lit(0)))
        .withColumn("count_sum", F.col("count_sum") + F.coalesce("more_count", F.lit(0)))
        .drop("link_row", "more_best", "more_count")
    )


def token_links(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Per document the numbers of tokens, groups and links, the corpus scores of its links, and a digest of its groups."""
    aligned = align_tokens(docs, path_a, path_b)
    size_b = sentencepiece.SentencePieceProcessor(model_file=path_b).get_piece_size()
    some = F.col("groups") != ""
    digests = aligned.select(
        "doc_id", "n_a", "n_b", F.when(some, F.length("groups") - F.length(F.replace("groups", F.lit(";"), F.lit(""))) + 1).otherwise(0).cast("long").alias("n_groups"),
        F.when(some, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("").alias("groups_sha256"), "links",
    )
    return score_links(digests, size_b).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
