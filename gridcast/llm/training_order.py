"""Training-order shards: token ids of all documents, packed into sequences and written in shuffled order.

Documents are dealt to parts by a hash of their id and text, and sorted by it. Each document's ids and an end
token follow one another within a part and are cut into sequences of one length, so that the order depends on
the documents and the key alone, not on files or machines. A keyed Feistel permutation with cycle-walking gives every sequence its slot in training order
without sorting or storing the order. Slots are dealt to shards by range, and every sequence takes the same
number of bytes, so ``slot`` lies at ``(slot % per_shard) * stride`` of shard ``slot // per_shard``: readers
go through shards in sequence and resume anywhere.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.common import kept, shuffles_freed
from gridcast.llm.tokens import share_model, shared_counter
from gridcast.session import new_work_dir, ship_package

# Fills the last sequence of a part; no vocabulary piece has this id.
PAD = 0xFFFF
# Bytes of text in a part, about, as long as that gives no more than so many parts.
PART_BYTES, PARTS = 16 << 20, 10_000


def feistel_slots(index: np.ndarray, n: int, key: int, rounds: int = 4) -> np.ndarray:
    """A permutation of 0 .. n-1 chosen by ``key``, at the given places.

    A Feistel network permutes the next larger even power of two; a result of n or more goes through it
    again until it falls below n.
    """
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    low = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.SeedSequence(key).generate_state(rounds, np.uint64)

    def permute(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & low
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & low)
        return left << half | right

    out = permute(np.asarray(index, np.uint64))
    while len(over := np.flatnonzero(out >= n)):
        out[over] = permute(out[over])
    return out.astype(np.int64)


def stride_of(length: int) -> int:
    """Bytes of a sequence in a shard: 16-bit ids and a line feed."""
    return 2 * length + 1


def write_shards(
    docs: DataFrame, model_path: str, out_dir: str | None = None, length: int = 2048, per_shard: int = 8192, key: int = 0
) -> DataFrame:
    """Write the shards under ``out_dir`` (default: a new shared folder) and return where each document lies.

    One row for every piece of a document in a sequence: ``doc_id``, ``piece``, ``slot``, ``shard``,
    ``byte_offset`` in the shard, ``n_ids`` (the last piece ends with the end token) and ``path``.
    NULL and empty texts are an end token; repeated rows are written as often as they come.
    """
    spark = docs.sparkSession
    ship_package(spark)
    model = share_model(docs, model_path)
    out_dir = out_dir or os.path.join(new_work_dir(spark, "training-order"), "shards")
    id_type = docs.schema["doc_id"].dataType.simpleString()

    names = ["part", "number", "ids", "doc_id", "start", "n_ids"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each sequence, its ids compressed, and one for each document, with its place in the part. A task has one part."""
        counter, part = shared_counter(model, True), 0
        end, codec = np.array([counter.library.eos_id()], "<u2").tobytes(), pa.Codec("zstd")
        held, at, number = b"", 0, 0

        def sequences(ids: bytes) -> pa.RecordBatch:
            cut = [codec.compress(ids[k : k + 2 * length], asbytes=True) for k in range(0, len(ids), 2 * length)]
            numbers = pa.array(np.arange(number, number + len(cut)))
            rest = [pa.nulls(len(cut), t) for t in (id_type, pa.int64(), pa.int64())]
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(cut), part, np.int32)), numbers, pa.array(cut, pa.binary()), *rest], names)

        for b in batches:
            if not b.num_rows:
                continue
            id_type, part = b.schema.field(0).type, b.column(2)[0].as_py()
            found = [b"".join((*x, end)) for x in counter.of_texts(t.as_py() for t in b.column(1))]
            n = np.fromiter(map(len, found), np.int64, len(found)) // 2
            starts = at + np.cumsum(n) - n
            at += int(n.sum())
            rest = [pa.nulls(len(n), pa.int64()), pa.nulls(len(n), pa.binary())]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), part, np.int32)), *rest, b.column(0), pa.array(starts), pa.array(n)], names)
            ids = b"".join((held, *found))
            whole = len(ids) // (2 * length) * 2 * length
            yield sequences(ids[:whole])
            held, number = ids[whole:], number + whole // (2 * length)
        if held:
            yield sequences(held + np.full(length - len(held) // 2, PAD, "<u2").tobytes())

    text = F.col("text").cast("string")
    size = docs.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()[0]
    n_parts = min(PARTS, size // PART_BYTES + 1)
    place = F.xxhash64("doc_id", text)
    packed = kept(
        docs.select("doc_id", text.alias("text"), F.pmod(place, F.lit(n_parts)).cast("int").alias("part"), place.alias("place"))
        .repartitionById(n_parts, "part")
        .sortWithinPartitions("place", "doc_id", "text")
        .select("doc_id", "text", "part")
        .mapInArrow(
            pack, f"part int, number long, ids binary, doc_id {id_type}, start long, n_ids long"
        ),
        "sequences",
    )
    sequences = packed.where(F.col("number").isNotNull())
    first, total = {}, 0
    for part, n in sorted((r.part, r["count"]) for r in sequences.groupBy("part").count().collect()):
        first[part] = total
        total += n

    @F.pandas_udf("long")
    def slot_of(part: pd.Series, number: pd.Series) -> pd.Series:
        return pd.Series(feistel_slots(part.map(first).to_numpy(np.int64) + number.to_numpy(), total, key))

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for b in batches:
            ids = [codec.decompress(x.as_buffer(), 2 * length, asbytes=True) for x in b.column(2)]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(ids, pa.binary())], ["shard", "slot", "ids"])

    shard = F.expr(f"slot div {per_shard}").cast("int")
    placed = sequences.select(slot_of("part", "number").alias("slot"), "ids").withColumn("shard", shard)
    # Every other shard is written first, so that only half of the ids lie in shuffle files at a time.
    with shuffles_freed(spark):
        for turn in (0, 1):
            (
                placed.where(F.col("shard") % 2 == turn)
                .repartitionById(max(1, -(-total // per_shard)), "shard")
                .select("shard", "slot", "ids")
                .mapInArrow(unpacked, "shard int, slot long, ids binary")
                .sortWithinPartitions("shard", "slot")
                .select("shard", F.col("ids").cast("string").alias("value"))
                .write.mode("append").partitionBy("shard").option("lineSep", "\n").text(out_dir)
            )
    last = F.col("start") + F.col("n_ids")
    pieces = packed.where(F.col("start").isNotNull()).select(
        "part", "doc_id", "start", last.alias("end"),
        F.posexplode(F.sequence(F.expr(f"start div {length}"), F.expr(f"(start + n_ids - 1) div {length}"))).alias("piece", "number"),
    )
    begin = F.greatest("start", F.col("number") * length)
    return pieces.withColumn("slot", slot_of("part", "number")).select(
        "doc_id", "piece", "slot", shard.alias("shard"),
        (F.col("slot") % per_shard * stride_of(length) + 2 * (begin - F.col("number") * length)).alias("byte_offset"),
        (F.least("end", (F.col("number") + 1) * length) - begin).cast("int").alias("n_ids"),
        F.concat(F.lit(f"{out_dir}/shard="), shard).alias("path"),
    )
