"""Language-model scores by prediction by partial matching (PPM) over a trie of byte contexts.

Every byte of a text is predicted from the longest context that has seen it. The first two bytes of a word
are predicted from up to three bytes before them, which reach over the space into the word before; each
later byte, and the space after the word, from the whole word up to there. A context that has not seen a
byte escapes to the last two bytes, then to one, to none, and to equal chances. The chance of an escape is
estimated from how many different bytes a context has seen, and those are excluded below. The model adapts
to each text: a growing share of a word's probability is how often the text itself has had the word so far.

So what a word adds to a text is a part that depends on its neighbour, from tables of at most 2^24 entries
that every worker holds, and a part that depends on the word alone. The second is computed once for each
different word: sorted words are a trie, in which every context is a stretch of neighbours. The words are cut
into ranges; contexts that reach over a cut are counted in all ranges first. The most frequent words are sent
to every worker and the others joined, which changes the work, not the scores.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.common import kept
from gridcast.session import ship_package

# Most words that are sent to every worker.
SENT_WORDS = 250_000
# Words of a range, about, and how many candidates for its end are looked at.
RANGE, CANDIDATES = 250_000, 16
# Bytes of a word that its own contexts hold; later ones are predicted from the last two.
DEPTH = 32
DISCOUNT = 0.4
# Largest share of the text's own words in a probability, and after how many words it is half as large.
OWN_SHARE, OWN_HALF = 0.2, 50
# The end of a text, which no word can equal.
END = b"\n"
# Different words that a task gathers before it passes on their counts.
_HELD = 400_000
# Texts handled together.
AT_ONCE = 500
_SPACE = ord(" ")


def tokens_of(text: str | None) -> list[bytes]:
    """Words with ASCII capitals lowered, then the end."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END]


def hashed(word: bytes) -> int:
    """The number of a word, 0 or more."""
    return int.from_bytes(blake2b(word, digest_size=8).digest(), "big") >> 1


def border_grams(tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The first and the second byte of every token, each behind the two bytes that predict it beside the space.

    The tokens begin with a text's first one. A token of one byte has the space after it as its second.
    """
    spelled = np.frombuffer(b" %s %s " % (END, b" ".join(tokens)), np.uint8)
    before = np.flatnonzero(spelled == _SPACE)[1:-1]
    two, one, first, second = (spelled[before + k].astype(np.int64) for k in (-2, -1, 1, 2))
    return two << 16 | one << 8 | first, one << 16 | first << 8 | second


def inner_grams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every third and later byte of the words, and the space after each, behind the two bytes before it; and whose word it is."""
    spelled = np.frombuffer(b" ".join([*words, b""]), np.uint8).astype(np.int64)
    ends = np.flatnonzero(spelled == _SPACE)
    owner = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=-1))
    inside = np.flatnonzero(owner[2:] == owner[:-2]) + 2
    return spelled[inside - 2] << 16 | spelled[inside - 1] << 8 | spelled[inside], owner[inside]


def continued(n: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Chances of each byte (last axis) after contexts that saw it ``n`` times, given those after the shorter contexts."""
    seen, total = n > 0, n.sum(-1, keepdims=True)
    left = DISCOUNT * seen.sum(-1, keepdims=True) / np.maximum(total, 1)
    escaped = left * shorter / np.maximum(1e-9, 1 - (shorter * seen).sum(-1, keepdims=True))
    return np.where(total == 0, shorter, np.where(seen, (n - DISCOUNT) / np.maximum(total, 1), escaped))


class ByteTable:
    """Chances of a byte after two others, from counted grams of three bytes."""

    def __init__(self, grams: np.ndarray, n: np.ndarray):
        after_one = np.bincount(grams & 0xFFFF, n, 1 << 16).reshape(256, 256)
        one = continued(after_one, continued(after_one.sum(0), np.full(256, 1 / 256)))
        contexts, at = np.unique(grams >> 8, return_inverse=True)
        after_two = np.zeros((len(contexts), 256))
        after_two[at, grams & 0xFF] = n
        self.chances = np.concatenate([continued(after_two, one[contexts & 0xFF]), one]).astype(np.float32)
        # Contexts that were never seen have the row of their last byte.
        self.row = len(contexts) + (np.arange(1 << 16) & 0xFF)
        self.row[contexts] = np.arange(len(contexts))

    def __call__(self, grams: np.ndarray) -> np.ndarray:
        return self.chances[self.row[grams >> 8], grams & 0xFF].astype(float)


def _nonzero(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.flatnonzero(counts)
    return at, counts[at].astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with how often training texts (``n``) and all texts (``seen``) have them, and border grams of training
    texts, those of second bytes from 2^24 on; summed within a task in bounded memory."""

    def words(held: Counter, held_out: bool) -> pa.RecordBatch:
        seen = pa.array(list(held.values()), pa.int64())
        n = pa.array(np.zeros(len(held), np.int64)) if held_out else seen
        return pa.RecordBatch.from_arrays([pa.array(list(held), pa.binary()), pa.nulls(len(held), pa.int64()), n, seen], names)

    names = ["key", "gram", "n", "seen"]
    counters, grams = {False: Counter(), True: Counter()}, np.zeros(1 << 25, np.int32)
    for b in batches:
        for k in range(0, b.num_rows, AT_ONCE):
            some = b.slice(k, AT_ONCE)
            learned = []
            for t, held_out in zip(some.column(0), some.column(1).to_pylist()):
                tokens = tokens_of(t.as_py())
                counters[held_out].update(tokens)
                if not held_out:
                    learned += tokens
            if learned:
                first, second = border_grams(learned)
                np.add.at(grams, first, 1)
                np.add.at(grams, second + (1 << 24), 1)
            for held_out, held in counters.items():
                if len(held) > _HELD:
                    yield words(held, held_out)
                    held.clear()
    for held_out, held in counters.items():
        yield words(held, held_out)
    at, n = map(pa.array, _nonzero(grams))
    yield pa.RecordBatch.from_arrays([pa.nulls(len(at), pa.binary()), at, n, n], names)


def _count_inner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Inner grams of different words."""
    counts = np.zeros(1 << 24, np.int32)
    for b in batches:
        np.add.at(counts, inner_grams(b.column(0).to_pylist())[0], 1)
    yield pa.RecordBatch.from_arrays([*map(pa.array, _nonzero(counts))], ["gram", "n"])


# For a context that reaches over a cut: the bytes after it and their counts.
Shared = dict[bytes, tuple[np.ndarray, np.ndarray]]


class SortedWords:
    """The trie of the sorted different words of one range, with their counts in training texts."""

    def __init__(self, words: list[bytes], n: np.ndarray):
        self.words, self.n = words, n
        self.sizes = np.fromiter(map(len, words), np.int64, len(words))
        self.spelled = np.frombuffer(b"".join([w[:DEPTH].ljust(DEPTH) for w in words]), np.uint8).reshape(-1, DEPTH).astype(np.int64)
        unlike = self.spelled[1:] != self.spelled[:-1]
        same = np.where(unlike.any(1), unlike.argmax(1), DEPTH)
        # Bytes that each word shares with the one before it.
        self.shared = np.concatenate([[-1], same])

    def level(self, j: int) -> tuple[np.ndarray, ...]:
        """Of the contexts of ``j`` bytes: their words, what follows each word's context (its place below), and for
        everything that follows one: a word that has it, its context's place, and its count."""
        at = np.flatnonzero(self.sizes >= j)
        context = np.cumsum(self.shared[at] < j) - 1
        begins = self.shared[at] <= j
        firsts = np.flatnonzero(begins)
        n = np.add.reduceat(self.n[at], firsts) if len(at) else np.empty(0, np.int64)
        return at, np.cumsum(begins) - 1, at[firsts], context[firsts], n

    def at_cuts(self, cut: set[bytes]) -> Iterator[tuple[bytes, int, int]]:
        """What this range has seen after contexts that reach over a cut, which hold its first or last word."""
        for j in range(2, DEPTH):
            edges = {self.words[k][:j] for k in (0, -1) if self.sizes[k] >= j} & cut
            if edges:
                _, _, word, context, n = self.level(j)
                for edge in edges:
                    own = context == context[0 if self.words[word[0]][:j] == edge else -1]
                    yield from ((edge, int(b), int(c)) for b, c in zip(self.spelled[word[own], j], n[own]) if c)

    def spell(self, shared: Shared, inner: ByteTable) -> np.ndarray:
        """The log10 probability of each word's third and later bytes and the space after it."""
        out = np.zeros(len(self.words))
        for j in range(2, min(DEPTH, int(self.sizes.max(initial=0)) + 1)):
            at, follows, word, context, n = self.level(j)
            byte, before = self.spelled[word, j], self.spelled[word, j - 2] << 16 | self.spelled[word, j - 1] << 8
            below = inner(before | byte)
            total, kinds, covered = (np.bincount(context, x) for x in (n, n > 0, below * (n > 0)))
            for k in {0, len(word) - 1}:
                bytes_, counts = shared.get(self.words[word[k]][:j], (None, None))
                if bytes_ is not None:
                    own, whole = context == context[k], np.zeros(256, np.int64)
                    whole[bytes_] = counts
                    n[own] = whole[byte[own]]
                    total[context[k]], kinds[context[k]], covered[context[k]] = counts.sum(), len(counts), inner(before[k] | bytes_).sum()
            total, kinds, covered = total[context], kinds[context], covered[context]
            some = np.maximum(total, 1)
            escaped = DISCOUNT * kinds / some * below / np.maximum(1e-9, 1 - covered)
            out[at] += np.log10(np.where(total == 0, below, np.where(n > 0, (n - DISCOUNT) / some, escaped)))[follows]
        long = np.flatnonzero(self.sizes >= DEPTH)
        if len(long):
            grams, owner = inner_grams([self.words[k][DEPTH - 2 :] for k in long])
            out[long] += np.bincount(owner, np.log10(inner(grams)), len(long))
        return out


def _range_at_a_time(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each range; they come sorted by range and word."""
    held: list[pa.RecordBatch] = []
    for b in batches:
        ranges = b.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(ranges)) + 1).tolist(), len(ranges)]
        for i, k in zip(cuts, cuts[1:]):
            if k > i:
                if held and held[0].column(0)[0].as_py() != ranges[i]:
                    yield pa.Table.from_batches(held)
                    held = []
                held.append(b.slice(i, k - i))
    if held:
        yield pa.Table.from_batches(held)


def spell_words(words: DataFrame) -> DataFrame:
    """``words(key, n, seen)`` with their ``number`` and ``spelled``, the log10 probability of their third and later bytes."""
    spark = words.sparkSession

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(map(hashed, b.column(0).to_pylist()), pa.int64())], ["key", "n", "seen", "number"])

    # Words chosen by their numbers cut all words into ranges of about equal size.
    found = words.mapInArrow(numbered, "key binary, n long, seen long, number long").where(F.col("number") % (RANGE // CANDIDATES) == 0)
    cuts = sorted(bytes(r.key) for r in found.select("key").collect())[CANDIDATES - 1 :: CANDIDATES]
    over_cuts = {w[:j] for w in cuts for j in range(2, min(DEPTH, len(w) + 1))}

    def ranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([pa.array([bisect_right(cuts, w) for w in b.column(0).to_pylist()], pa.int32()), *b.columns], ["range", "key", "n", "seen"])

    in_ranges = words.mapInArrow(ranged, "range int, key binary, n long, seen long").repartitionById(len(cuts) + 1, "range").sortWithinPartitions("range", "key")

    def trie(rows: pa.Table) -> SortedWords:
        return SortedWords(rows["key"].to_pylist(), rows["n"].to_numpy())

    def at_cuts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _range_at_a_time(batches):
            yield pa.RecordBatch.from_pylist([dict(zip(("context", "byte", "n"), x)) for x in trie(rows).at_cuts(over_cuts)], context_schema)

    context_schema = pa.schema({"context": pa.binary(), "byte": pa.int64(), "n": pa.int64()})
    lists: dict[bytes, list[tuple[int, int]]] = {}
    if cuts:
        for r in in_ranges.mapInArrow(at_cuts, "context binary, byte long, n long").groupBy("context", "byte").agg(F.sum("n").alias("n")).collect():
            lists.setdefault(bytes(r.context), []).append((r.byte, r.n))
    grams = words.where("n > 0").select("key").mapInArrow(_count_inner, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    inner = ByteTable(grams["gram"].to_numpy(), grams["n"].to_numpy())
    known = spark.sparkContext.broadcast(({c: tuple(np.array(x).T) for c, x in lists.items()}, inner))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _range_at_a_time(batches):
            keys = rows["key"].to_pylist()
            out = pa.table([*rows.columns[1:], pa.array(map(hashed, keys), pa.int64()), pa.array(trie(rows).spell(*known.value))],
                           ["key", "n", "seen", "number", "spelled"])
            yield from out.to_batches(max_chunksize=10_000)

    return in_ranges.mapInArrow(spell, "key binary, n long, seen long, number long, spelled double")


def most_frequent(words: DataFrame, at_most: int) -> int:
    """The least ``seen`` of the most frequent words, set so that they are ``at_most``."""
    least, total = 1 << 62, 0
    for r in words.groupBy("seen").agg(F.count("*").alias("rows")).orderBy(F.desc("seen")).toLocalIterator():
        total += r.rows
        if total > at_most:
            break
        least = r.seen
    return least


class Frequent:
    """What every worker holds: the frequent words, and the chances of bytes after a border."""

    def __init__(self, words: pa.Table, first: ByteTable, second: ByteTable):
        self.ids = {w: k for k, w in enumerate(words["key"].to_pylist())}
        # The last entry is for all other words.
        self.spelled, self.base, self.known = (np.append(words[c].to_numpy(), 0) for c in ("spelled", "base", "known"))
        self.first, self.second = first, second

    def score(self, texts: list[list[bytes]]) -> tuple[list[np.ndarray], tuple[np.ndarray, ...]]:
        """Each text's sums of score, base score and known words over what is held. Then of each other word: its text, its
        number, the share of the text's own words, and the trie's part without the word's spelling."""
        tokens = list(chain.from_iterable(texts))
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        starts = np.cumsum(lengths) - lengths
        ids = np.fromiter(map(self.ids.get, tokens, repeat(-1)), np.int64, len(tokens))
        others = np.flatnonzero(ids < 0)
        numbers = np.fromiter((hashed(tokens[k]) for k in others.tolist()), np.int64, len(others))
        alike = ids.copy()
        alike[others] = -1 - numbers
        own, rest = own_words(alike, lengths)
        first, second = border_grams(tokens)
        trie = np.log10(rest * self.first(first) * self.second(second)) + self.spelled[ids]
        again = own > 0
        score = trie.copy()
        score[again] = np.log10(own[again] + 10 ** trie[again])
        score[others[again[others]]] = 0
        sums = [np.add.reduceat(x, starts) for x in (score, self.base[ids], self.known[ids])]
        return sums, (np.searchsorted(starts, others, "right") - 1, numbers, own[others], trie[others])


def own_words(words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What a text's words so far add to the probability of each next one, and the share left to the trie."""
    text = np.repeat(np.arange(len(lengths)), lengths)
    so_far = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    order = np.lexsort((words, text))
    new = np.diff(words[order], prepend=~words[order[:1]]).astype(bool) | np.diff(text[order], prepend=-1).astype(bool)
    begins = np.flatnonzero(new)
    times = np.empty(len(words), np.int64)
    times[order] = np.arange(len(words)) - np.repeat(begins, np.diff(begins, append=len(words)))
    share = OWN_SHARE / (so_far + OWN_HALF)
    return share * times, 1 - share * so_far


@lru_cache(maxsize=1)
def shared_frequent(parts: Broadcast) -> Frequent:
    """What was sent, prepared once in each worker process."""
    return Frequent(*parts.value)


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Scores of every whole text by a model of those that are not ``held_out``; one row per input row.

    ``n_tokens`` counts words and the end, ``n_known`` those that training texts have, ``train_tokens`` all
    of theirs. ``base_score`` is the log10 probability by word counts with 0.1 added, ``score`` that of the
    model. A NULL text is its end alone. Texts of which it is not known whether they are held out are not
    learned from. Without training texts every base score is 0, and ``score`` gives all bytes equal chances.
    """
    ship_package(docs.sparkSession)
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"), held_out.alias("held_out"))

    split = texts.select("text", F.coalesce("held_out", F.lit(True)).alias("held_out"))
    sums = (F.sum(c).alias(c) for c in ("n", "seen"))
    counted = kept(split.mapInArrow(_count, "key binary, gram long, n long, seen long").groupBy("key", "gram").agg(*sums), "counts")
    words = counted.where("gram IS NULL").select("key", "n", "seen")
    n_tokens, n_words = words.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    borders = counted.where("gram IS NOT NULL").select("gram", "n").toArrow()
    grams, n = borders["gram"].to_numpy(), borders["n"].to_numpy()
    border = [ByteTable(grams[own] & 0xFFFFFF, n[own]) for own in (grams < 1 << 24, grams >= 1 << 24)]

    base = F.log10((F.col("n") + 0.1) / float(n_tokens + 0.1 * (n_words + 1))).alias("base")
    known = (F.col("n") > 0).cast("long").alias("known")
    vocabulary = kept(spell_words(words).select("key", "number", "seen", "spelled", base, known), "vocabulary")
    least = most_frequent(vocabulary, SENT_WORDS)
    sent = vocabulary.where(F.col("seen") >= least).select("key", "spelled", "base", "known").toArrow()
    shared = spark.sparkContext.broadcast((sent, *border))
    info = [("doc_id", docs.schema["doc_id"].dataType.simpleString()), ("held_out", "boolean"), ("n_tokens", "long"),
            ("known", "long"), ("base", "double"), ("score", "double")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text, and one for each of its words that were not sent."""
        frequent, row = shared_frequent(shared), TaskContext.get().partitionId() << 40
        names = ["row", "number", "own", "trie", "text"]
        for b in batches:
            for k in range(0, b.num_rows, AT_ONCE):
                some = b.slice(k, AT_ONCE)
                tokens = [tokens_of(t.as_py()) for t in some.column(1)]
                (score, base, known), (owner, numbers, own, trie) = frequent.score(tokens)
                rows = np.arange(row, row + len(tokens))
                about = pa.StructArray.from_arrays(
                    [some.column(0), some.column(2), pa.array(list(map(len, tokens)), pa.int64()), pa.array(known), pa.array(base), pa.array(score)],
                    [name for name, _ in info])
                # No word has a negative number; these also spread the texts over the join's partitions.
                none = pa.nulls(len(rows), pa.float32())
                yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(-1 - rows), none, none, about], names)
                own, trie = (pa.array(x.astype(np.float32), mask=own == 0) for x in (own, trie))
                yield pa.RecordBatch.from_arrays([pa.array(rows[owner]), pa.array(numbers), own, trie, pa.nulls(len(owner), about.type)], names)
                row += len(tokens)

    fields = ", ".join(f"{name}: {kind}" for name, kind in info)
    scored = texts.mapInArrow(run, f"row long, number long, own float, trie float, text struct<{fields}>")
    # A word that is new to its text adds up; otherwise the text's own words count too.
    word_score = F.coalesce(F.log10(F.col("own") + F.pow(F.lit(10.0), F.col("trie") + F.col("spelled"))), "spelled")
    others = vocabulary.where(F.col("seen") < least).select("number", "spelled", "base", "known")
    return (
        scored.join(others, "number", "left")
        .groupBy("row")
        .agg(
            *(F.max(f"text.{name}").alias(name) for name in ("doc_id", "held_out", "n_tokens")),
            F.sum(F.coalesce("text.known", "known")).alias("n_known"), F.lit(n_tokens).cast("long").alias("train_tokens"),
            F.sum(F.coalesce("text.base", "base")).alias("base_score"), F.sum(F.coalesce(F.col("text.score"), word_score)).alias("score"),
        )
        .drop("row")
    )


def tenth_held_out(doc_id: Column) -> Column:
    """True for one document in ten, by a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 10 == 0
