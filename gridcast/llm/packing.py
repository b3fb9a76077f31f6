"""Whole documents packed into as few fixed-length training sequences as best fit finds.

Best-fit decreasing takes documents from the longest to the shortest and puts each into the sequence with
the least room that still holds it. Documents of one length are alike, so the packing follows from the
number of documents of each length alone, at most ``capacity`` numbers whatever the size of the corpus. A
segment tree over the remaining room finds the tightest open sequences in logarithmic time; they take as
many documents of that length as they hold. The result is a short list of runs: documents ``first`` and up
of a length go into sequences ``sequence`` and up, ``fit`` in each. Every document then finds its place
from its number among the documents of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.byte_vocabulary import shared_vocabulary
from gridcast.llm.common import written
from gridcast.llm.tokens import share_model
from gridcast.session import ship_package


class OpenSequences:
    """Ranges of sequences by the room left in them, with a segment tree over the rooms 0 .. ``capacity``."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.filled = [False] * (2 * self.leaves)
        self.ranges: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def _mark(self, room: int) -> None:
        node = self.leaves + room
        self.filled[node] = bool(self.ranges[room])
        while node > 1:
            node //= 2
            self.filled[node] = self.filled[2 * node] or self.filled[2 * node + 1]

    def add(self, room: int, first: int, count: int) -> None:
        if room and count:
            self.ranges[room].append((first, count))
            self._mark(room)

    def take(self, length: int) -> tuple[int, int, int] | None:
        """Remove and return the range with the least room of at least ``length``: room, first, count."""
        node = self.leaves + length
        while not self.filled[node]:
            # Climb to the nearest subtree to the right; past the last one there is none.
            while node & 1:
                node //= 2
            if node == 0:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.filled[2 * node] else 2 * node + 1
        room = node - self.leaves
        first, count = self.ranges[room].pop()
        self._mark(room)
        return room, first, count


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where the documents of each length go, as runs ``(length, first, sequence, fit, offset)``.

    The documents of ``length`` numbered ``first`` and up, until the next run of that length, lie in
    sequences ``sequence`` and up, ``fit`` in each, from ``offset`` on.
    """
    runs, opened, rooms = [], 0, OpenSequences(capacity)
    for length in sorted(counts, reverse=True):
        placed = 0
        while placed < counts[length]:
            left = counts[length] - placed
            found = rooms.take(length)
            if found is None:
                found = capacity, opened, -(-left // (capacity // length))
                opened += found[2]
            room, sequence, count = found
            fit = room // length
            runs.append((length, placed, sequence, fit, capacity - room))
            full, rest = divmod(min(left, count * fit), fit)
            rooms.add(room - fit * length, sequence, full)
            rooms.add(room - rest * length, sequence + full, 1 if rest else 0)
            used = full + (1 if rest else 0)
            rooms.add(room, sequence + used, count - used)
            placed += full * fit + rest
    return runs


def _pieces(docs: DataFrame, vocabulary_path: str, capacity: int, end_id: int) -> DataFrame:
    """A row for each piece, with its number among the pieces of its length in its partition."""
    vocabulary = share_model(docs, vocabulary_path)
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "number"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = shared_vocabulary(vocabulary.value), TaskContext.get().partitionId()
        end, seen = np.array([end_id], "<u4").tobytes(), np.zeros(capacity + 1, np.int64)
        for b in batches:
            row, piece, start, length, crc = [], [], [], [], []
            for k, text in enumerate(b.column(1)):
                ids = memoryview(encoder.encode(text.as_py() or "").astype("<u4").tobytes() + end)
                n = len(ids) // 4
                # Only the first piece is shorter than a sequence.
                cuts = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                for j, (a, z) in enumerate(zip(cuts, cuts[1:])):
                    row.append(k), piece.append(j), start.append(a), length.append(z - a)
                    crc.append(zlib.crc32(ids[4 * a : 4 * z]))
            lengths = pd.Series(length, dtype="int64")
            number = seen[lengths] + lengths.groupby(lengths).cumcount().to_numpy()
            seen += np.bincount(lengths, minlength=capacity + 1)
            columns = [b.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32())]
            columns += [pa.array(x, pa.int64()) for x in (start, length, crc)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.full(len(row), part, np.int32)), pa.array(number)], names)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        cut, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, part int, number long"
    )


def pack_documents(docs: DataFrame, vocabulary_path: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Where every document lies in sequences of at most ``capacity`` token ids.

    A document's ids end with ``end_id``. Only documents longer than a sequence are cut, and only their first
    piece may be short. One row for each piece: ``doc_id``, ``piece``, ``start`` (ids of the document before
    it), ``length``, ``ids_crc32`` (of its little-endian 32-bit ids), ``sequence_id`` and ``offset`` in the
    sequence. NULL and empty texts are an end id; repeated rows are packed as often as they come; a NULL
    ``doc_id`` is kept; no documents give no rows.
    """
    ship_package(docs.sparkSession)
    pieces = written(_pieces(docs, vocabulary_path, capacity, end_id), "pieces")
    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    # At most one row for each length up to the capacity.
    totals = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = np.array(sorted(best_fit_decreasing(totals, capacity)), np.int64).reshape(-1, 5)
    span = 1 + max(totals.values(), default=0)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        run = runs[np.searchsorted(runs[:, 0] * span + runs[:, 1], length * span + number, "right") - 1]
        step = number.to_numpy() - run[:, 1]
        return pd.DataFrame({"sequence_id": run[:, 2] + step // run[:, 3], "offset": run[:, 4] + step % run[:, 3] * run[:, 0]})

    return (
        pieces.join(offsets, ["part", "length"])
        .withColumn("place", place("length", F.col("number") + F.col("earlier")))
        .select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")
    )
