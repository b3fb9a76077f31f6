"""Exact token counts and ids of a SentencePiece BPE vocabulary, mostly by looking up whole words.

No piece of such a vocabulary has a space after another character, so no merge crosses from a word into
the space before the next one, and a text's tokens are those of its words, each with the spaces before it.
Pieces that the library itself encodes as one token are found out once; words equal to one of them count
directly, other words are merged by the library and remembered.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.session import ship_package

SPACE = "▁"
_SPACED = re.compile(" *[^ ]+| +$")
# Words remembered by a worker, the longest of them, the characters of text looked up at once, and the
# unknown words that one call of the library encodes.
REMEMBERED, LONGEST, AT_ONCE, TOGETHER = 500_000, 64, 1_000_000, 1000


class PieceCounter(dict):
    """Tokens of a word under the word without its first space. ``ids`` gives them as 16-bit numbers."""

    def __init__(self, model: bytes, ids: bool = False):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.library.id_to_piece(k) for k in range(self.library.get_piece_size())]
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces) or self.library.encode("a  b ", out_type=str)[-1] != SPACE:
            raise ValueError("words of this vocabulary do not encode on their own")
        if ids and len(pieces) >= 1 << 16:
            raise ValueError("16 bits do not hold the ids of this vocabulary and one for padding")
        self.packed, self.first = ids, np.array([p.startswith(SPACE) for p in pieces])
        self.value = (lambda t: np.array(t, "<u2").tobytes()) if ids else len
        words = [p[1:] for p in pieces if re.fullmatch(f"{SPACE}[^{SPACE}]+", p)]
        self.proven = {w: self.value(t) for w, t in zip(words, self.library.encode(words, num_threads=1)) if len(t) == 1}
        self.proven[""] = self.value([self.library.piece_to_id(SPACE)])
        self.update(self.proven)

    def words(self, text: str) -> list[str]:
        """The text's words, each without the first of the spaces before it."""
        text = text.replace(SPACE, " ")
        if not text:
            return []
        if "  " not in text and text[0] != " " and text[-1] != " ":
            return text.split(" ")
        return [w[1:] for w in _SPACED.findall(" " + text)]

    def of_texts(self, texts: Iterable[str | None]) -> Iterator[list]:
        """What the words of each text stand for. Unknown words of several texts go to the library at once."""
        some, size = [], 0
        for text in texts:
            some.append(self.words(text or ""))
            size += len(text or "")
            if size > AT_ONCE:
                yield from self._looked_up(some)
                some, size = [], 0
        yield from self._looked_up(some)

    def _looked_up(self, texts: list[list[str]]) -> Iterator[list]:
        found = [list(map(self.get, words)) for words in texts]
        new = list({w for words, values in zip(texts, found) if None in values for w, v in zip(words, values) if v is None})
        spaced = [w for w in new if w[0] == " "]
        self.update(zip(spaced, map(self.value, self.library.encode(spaced, num_threads=1))))
        plain = [w for w in new if w[0] != " "]
        for k in range(0, len(plain), TOGETHER):
            some = plain[k : k + TOGETHER]
            # Only a word's first token starts with a space, which tells the words apart again.
            ids = np.array(self.library.encode(" ".join(some), num_threads=1))
            cuts = [*np.flatnonzero(self.first[ids]).tolist(), len(ids)]
            if self.packed:
                joined = ids.astype("<u2").tobytes()
                self.update(zip(some, [joined[2 * a : 2 * b] for a, b in zip(cuts, cuts[1:])]))
            else:
                self.update(zip(some, [b - a for a, b in zip(cuts, cuts[1:])]))
        for words, values in zip(texts, found):
            if None in values:
                values = [self[w] if v is None else v for w, v in zip(words, values)]
            yield values
        for w in new:
            if len(w) > LONGEST:
                del self[w]
        if len(self) > REMEMBERED:
            self.clear()
            self.update(self.proven)


def share_model(docs: DataFrame, model_path: str):
    """The vocabulary file's bytes as a broadcast; a vocabulary is a few megabytes at most."""
    with open(model_path, "rb") as f:
        return docs.sparkSession.sparkContext.broadcast(f.read())


@lru_cache(maxsize=1)
def shared_counter(model: Broadcast, ids: bool) -> PieceCounter:
    """One counter for all tasks of a worker, which know the words of earlier ones."""
    return PieceCounter(model.value, ids)


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of every whole text; NULL counts as empty."""
    ship_package(docs.sparkSession)
    model = share_model(docs, model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(model.value)
        for b in batches:
            n = list(map(sum, counter.of_texts(t.as_py() for t in b.column(2))))
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(n, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text")).mapInArrow(
        run, f"doc_id {id_type}, n_bytes long, n_tokens long"
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
