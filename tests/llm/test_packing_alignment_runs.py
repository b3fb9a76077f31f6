"""Packing, token alignment and periodic runs against plain versions of each."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from gridcast.llm import alignment, packing, periodic_runs
from gridcast.llm.byte_vocabulary import byte_alphabet
from gridcast.llm.jobs import byte_vocabulary_path, vocabulary_path

# Made-up texts: repeats, special strings, odd spaces, several scripts, and texts longer than a sequence.
TEXTS = [
    None, "", " ", "  two  spaces ", "plain words here", "plain words here", "one\n\ntwo \n three", "tab\tand\x0bmore", "<|endoftext|> and </s>",
    "marks a space: ▁ here", "日本語 и русский 😀", "internationalization " * 40, "the " * 1500, " ".join(f"word{k % 7}x" for k in range(900)), " x　y",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, "clash", k) for k, text in enumerate(TEXTS)] + [(3, TEXTS[3], None, 0), (None, "no id here", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, length string, number long").repartition(3)


def best_fit(lengths: list[int], capacity: int) -> list[int]:
    """Filled lengths of the sequences, one document at a time."""
    rooms: list[int] = []
    for length in sorted(lengths, reverse=True):
        fits = [room for room in rooms if room >= length]
        if fits:
            rooms.remove(min(fits))
        rooms.append(min(fits, default=capacity) - length)
    return sorted(capacity - room for room in rooms)


@pytest.mark.parametrize("seed", range(60))
def test_packing_by_counts_equals_packing_one_by_one(seed):
    r = random.Random(seed)
    capacity = r.choice([1, 2, 7, 16, 33, 64])
    lengths = [r.randint(1, capacity) for _ in range(r.randint(0, 150))]
    counts, filled = Counter(lengths), defaultdict(list)
    runs = sorted(packing.best_fit_decreasing(counts, capacity))
    for length, count in counts.items():
        for k in range(count):
            _, first, sequence, fit, offset = [run for run in runs if run[0] == length and run[1] <= k][-1]
            filled[sequence + (k - first) // fit].append((offset + (k - first) % fit * length, length))
    for places in filled.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
    assert sorted(sum(length for _, length in places) for places in filled.values()) == best_fit(lengths, capacity)


def test_packed_documents_hold_all_ids_without_gaps(docs):
    rows = packing.pack_documents(docs, byte_vocabulary_path(), capacity=256).collect()
    library = Tokenizer.from_file(byte_vocabulary_path())
    expected, lengths = [], []
    for row in docs.collect():
        ids = np.array([*library.encode(row.text or "", add_special_tokens=False).ids, 2], "<u4")
        first = (len(ids) - 1) % 256 + 1
        for piece, (a, z) in enumerate(zip([0, *range(first, len(ids), 256)], range(first, len(ids) + 1, 256))):
            expected.append((row.doc_id or -1, piece, a, z - a, zlib.crc32(ids[a:z].tobytes())))
            lengths.append(z - a)
    assert sorted((r.doc_id or -1, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == sorted(expected)
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for some in places.values():
        assert [offset for offset, _ in sorted(some)] == np.cumsum([0, *(n for _, n in sorted(some))])[:-1].tolist()
    assert sorted(sum(n for _, n in some) for some in places.values()) == best_fit(lengths, 256)


def plain_alignment(text: str | None, library: Tokenizer, pieces: sentencepiece.SentencePieceProcessor):
    """Groups and linked pairs by comparing all tokens of a text with each other."""
    if not text:
        return "", []
    a, b, alphabet = library.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text), byte_alphabet()
    spelled_a = [bytes(alphabet[c] for c in library.id_to_token(k)) for k in a]
    spelled_b = [bytes([int(pieces.id_to_piece(k)[1:-1], 16)]) if pieces.is_byte(k) else pieces.id_to_piece(k).replace("▁", " ").encode() for k in b]
    if b"".join(spelled_a) != f" {text}".encode() or b"".join(spelled_b) != f" {text}".encode():
        return "", []
    spans = [[(sum(map(len, some[:k])), sum(map(len, some[: k + 1]))) for k in range(len(some))] for some in (spelled_a, spelled_b)]
    groups, start = [], 0
    for end in sorted({e for _, e in spans[0]} & {e for _, e in spans[1]}):
        inside = [",".join(str(k) for k, (i, j) in zip(ids, span) if start <= i and j <= end) for ids, span in zip((a, b), spans)]
        groups.append("|".join(inside))
        start = end
    links = [(x, y) for x, (i, j) in zip(a, spans[0]) for y, (k, m) in zip(b, spans[1]) if max(i, k) < min(j, m)]
    return ";".join(groups), links


@pytest.mark.parametrize("sent", [1, 500_000])
def test_aligned_tokens_equal_a_comparison_of_all_pairs(docs, monkeypatch, sent):
    monkeypatch.setattr(alignment, "SENT_PAIRS", sent)
    library = Tokenizer.from_file(byte_vocabulary_path())
    library.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=vocabulary_path())
    short = docs.where("text is null or length(text) < 2000")
    plain = [(row.doc_id or -1, *plain_alignment(row.text, library, pieces)) for row in short.collect()]
    counts = Counter(link for _, _, links in plain for link in links)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    expected = [
        (doc_id, groups.count(";") + 1 if groups else 0, len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
         hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        for doc_id, groups, links in plain
    ]
    rows = alignment.token_links(short, byte_vocabulary_path(), vocabulary_path()).collect()
    assert sorted((r.doc_id or -1, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in rows) == sorted(expected)


def test_alignment_of_random_texts():
    library = Tokenizer.from_file(byte_vocabulary_path())
    library.encode_special_tokens = True
    with open(byte_vocabulary_path(), "rb") as a, open(vocabulary_path(), "rb") as b:
        aligner = alignment.Aligner(a.read(), b.read())
    r = random.Random(5)
    parts = [" ", " ", " ", "  ", "\n", "\t", " ", "a", "don't", "x1", "é", "中", "😀", "<|endoftext|>", "...", "the", "▁", "<0x0A>", "\0", "ation", "hyper"]
    texts = ["".join(r.choices(parts, k=r.randint(0, 14))) for _ in range(3000)]
    for text, (groups, links, _, _) in zip(texts, aligner.of_texts(texts)):
        plain, pairs = plain_alignment(text, library, aligner.b)
        assert (groups, np.frombuffer(links, np.uint32).tolist()) == (plain, [x * aligner.size_b + y for x, y in pairs]), text


def plain_runs(words: list, min_words: int, min_repeats: int) -> list[tuple[int, int, int]]:
    """Every run by trying every period at every place."""
    n, runs = len(words), []
    for period in range(1, n // min_repeats + 1):
        i = 0
        while i + period < n:
            start = i
            while i + period < n and words[i] == words[i + period]:
                i += 1
            length = i + period - start
            shorter = any(all(words[k] == words[k + p] for k in range(start, start + length - p)) for p in range(1, period))
            if i > start and length >= max(min_words, min_repeats * period) and not shorter:
                runs.append((start, length, period))
            i += i == start
    return sorted(runs)


def repeating_words(seed: int) -> list[str]:
    """Random words in which some stretches repeat."""
    r = random.Random(seed)
    words = [f"w{r.randint(0, r.choice([1, 2, 30]))}" for _ in range(r.randint(0, 120))]
    for _ in range(r.randint(0, 2) if words else 0):
        start, period = r.randrange(len(words)), r.randint(1, 12)
        for i in range(start + period, min(len(words), start + r.randint(period, 80))):
            words[i] = words[i - period]
    return words


def test_runs_and_remaining_text_equal_a_search_of_all_periods(spark):
    texts = [repeating_words(seed) for seed in range(400)]
    docs = spark.createDataFrame([(k, "\n ".join(words)) for k, words in enumerate(texts)] + [(400, None)], "doc_id long, text string")
    for min_words in (24, 6, 1):
        for row in periodic_runs.periodic_runs(docs, min_words, 3).collect():
            words = texts[row.doc_id] if row.doc_id < 400 else []
            expected = plain_runs(words, min_words, 3)
            assert [tuple(run) for run in row.runs] == expected
            dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
            assert row.text == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_summary_names_the_run_that_repeats_most(spark):
    found = spark.createDataFrame(
        [(1, [(0, 24, 8), (40, 30, 10), (90, 31, 10)], "x"), (2, [(5, 30, 10), (50, 24, 8)], "x"), (3, [], "")],
        "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string",
    )
    rows = {r.doc_id: r for r in periodic_runs.summarise_runs(found).collect()}
    assert [tuple(rows[k])[1:6] for k in (1, 2, 3)] == [(3, 90, 31, 10, 3100), (2, 5, 30, 10, 3000), (0, None, None, None, None)]
    assert rows[2].runs_sha256 == hashlib.sha256(b"5,30,10\n50,24,8\n").hexdigest()
    assert rows[3].runs_sha256 == rows[3].collapsed_sha256 == hashlib.sha256(b"").hexdigest()


def test_empty_tables_give_no_rows(docs):
    none = docs.limit(0)
    assert packing.pack_documents(none, byte_vocabulary_path()).count() == 0
    assert alignment.token_links(none, byte_vocabulary_path(), vocabulary_path()).count() == 0
    assert periodic_runs.periodic_runs(none).count() == 0
