"""Corpus operators on small made-up texts, against plain versions of what they compute."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter
from math import log10, prod
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from gridcast.llm import (
    common_lines, decontaminate, extract, language_model, mixing, quality, simhash, tokens, training_order, url_filter,
)
from gridcast.llm.common import read_table
from gridcast.llm.jobs import vocabulary_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fp long, size string, row string, kept string"


def invented_texts() -> dict[int, str | None]:
    """Made-up texts: prose, near copies, repeated lines, symbols, blanks, and one long text."""
    rng = random.Random(3)
    words = [*["the", "of", "and", "to", "in"] * 20, *("".join(rng.choices("aeioulnrst", k=rng.randint(3, 8))) for _ in range(400))]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    texts: dict[int, str | None] = {k: prose(rng.randint(60, 200)) for k in range(40)}
    texts |= {40: texts[3], 41: texts[4] + " end", 42: None, 43: "", 44: " \t\n ", 45: "one", 46: "Ünï  códe two\n\nThe the the"}
    texts |= {47: "\n".join([prose(6)] * 20), 48: "\n".join([texts[5], "All rights are kept here."]), 49: prose(30_000), 50: "a# b$ c% " * 40}
    return texts


TEXTS = invented_texts()


@pytest.fixture(scope="module")
def docs(spark):
    """Extra columns bear names that the operators use themselves; one row comes twice."""
    rows = [(k, t, "en", None if k % 7 == 0 else f"site{k % 5}", 0, 9, "x", "y", "z") for k, t in [*TEXTS.items(), (3, TEXTS[3])]]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_measures(docs):
    for r in quality.quality_measures(docs).collect():
        w = words(TEXTS[r.doc_id])
        windows = Counter(zip(w, w[1:], w[2:]))
        repeated = {k + j for k in range(len(w) - 2) if windows[tuple(w[k : k + 3])] > 1 for j in range(3)}
        lines = [x for x in (TEXTS[r.doc_id] or "").split("\n") if words(x)]
        expected = (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in TEXTS[r.doc_id] or ""), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(w) < 50 or 100 * len(repeated) > 50 * len(w))
    kept = quality.passes_quality(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.select("doc_id").collect()} == {*range(42), 48, 49} - {r for r in range(40) if len(words(TEXTS[r])) < 50}


def test_quality_runs_no_python(docs):
    assert "Python" not in quality.passes_quality(docs)._jdf.queryExecution().executedPlan().toString()


def test_near_duplicate_groups(docs, monkeypatch):
    monkeypatch.setattr(simhash, "PIECE", 4)
    got = simhash.near_duplicate_groups(docs).collect()
    assert len(got) == len(TEXTS) + 1
    prints = {k: simhash.fingerprint(t) for k, t in TEXTS.items()}
    group = {k: k for k in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {k: (f"{prints[k]:016x}", group[k]) for k in prints}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))


def test_fingerprints_within_three_bits_are_found_in_any_order():
    rng = np.random.default_rng(1)
    fps = rng.integers(0, 1 << 63, 300, np.uint64)
    near = fps[:100] ^ (np.uint64(1) << rng.integers(0, 63, 100, np.uint64)) ^ (np.uint64(1) << rng.integers(0, 63, 100, np.uint64))
    every = np.unique(np.concatenate([fps, near]))
    q, m = simhash.GrayIndex(every).search(every, 3)
    brute = {(i, j) for i in range(len(every)) for j in np.flatnonzero(np.bitwise_count(every ^ every[i]) <= 3)}
    assert set(zip(q.tolist(), m.tolist())) == brute
    masks = simhash.bucket_masks(3)
    assert all(any(not (int(every[i]) ^ int(every[j])) & mask for mask in masks) for i, j in brute)


def test_benchmark_items_are_found_whole_texts_over(spark, docs):
    long = TEXTS[49].split()
    items = spark.createDataFrame(
        [(1, " ".join(long[25_000:25_030]).upper()), (2, "nothing of this is there at all, not a word"), (3, None), (4, ""), (5, " ".join(TEXTS[7].split()[10:40]))],
        "item_id int, text string",
    )
    found = decontaminate.benchmark_leaks(docs, items)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(7, 5), (49, 1)]
    clean = decontaminate.drop_leaks(docs, items)
    assert clean.columns == docs.columns and clean.count() == docs.count() - 2


def test_search_finds_every_item_with_enough_overlap():
    rng = random.Random(2)
    pool = [f"w{k}" for k in range(60)]
    items = [(k, " ".join(rng.choices(pool, k=rng.randint(3, 40))), None) for k in range(50)]
    index = decontaminate.ItemIndex(items, 5, 0.8, Counter())
    for _ in range(300):
        k = rng.randrange(50)
        own = items[k][1].split()
        text = " ".join([*rng.choices(pool, k=40), *own[: max(1, len(own) - rng.randint(0, 3))], *rng.choices(pool, k=40)])
        grams = set(decontaminate.shingles(text.split(), min(5, len(own))))
        overlap = np.mean([g in grams for g in decontaminate.shingles(own, 5)])
        assert (k in index.leaks(text)) or overlap < 0.8


def plain_leaks(text, items):
    """Items with enough shingles in some window of twice their length, by trying all of them everywhere."""
    words, found = text.split(), set()
    for k, item, _ in items:
        own = item.split()
        for first in range(0, len(words), len(own)):
            grams = set(decontaminate.shingles(words[first : first + 2 * len(own)], min(5, len(own))))
            if np.mean([g in grams for g in decontaminate.shingles(own, 5)]) >= 0.8:
                found.add(k)
    return found


def test_leaks_equal_a_search_of_all_windows_whatever_other_items_there_are():
    rng = random.Random(6)
    pool = [f"w{k}" for k in range(50)]
    items = [(k, " ".join(rng.choices(pool, k=rng.randint(2, 60))), None) for k in range(40)]
    unrelated = (99, " ".join(f"z{k}" for k in range(500)), None)
    alone, beside = (decontaminate.ItemIndex(some, 5, 0.8, Counter()) for some in (items, [*items, unrelated]))
    found = 0
    for _ in range(200):
        own = items[rng.randrange(40)][1].split()
        cut = rng.randint(0, len(own))
        gap = rng.choice([0, 0, 1, 30, 300])
        text = " ".join([*rng.choices(pool, k=rng.randint(0, 90)), *own[:cut], *rng.choices(pool, k=gap), *own[cut:], *rng.choices(pool, k=40)])
        expected = plain_leaks(text, items)
        assert {items[k][0] for k in alone.leaks(text)} == {items[k][0] for k in beside.leaks(text)} == expected
        found += len(expected)
    assert found > 50


@pytest.mark.parametrize("wrapper", ['form id="aspnetForm"', 'div class="social-sciences"', 'div id="search-results"', 'div class="related-work"'])
def test_an_element_around_the_whole_page_is_no_margin(wrapper):
    """A made-up page whose article lies in an element that sounds like a margin."""
    article = [f"Sentence {k} of an article on the weather of the last week, long enough to be read as text." for k in range(8)]
    html = (
        f"<body><nav><a href=a>Home</a></nav><{wrapper}>{''.join(f'<p>{p}</p>' for p in article)}</{wrapper.split()[0]}>"
        "<div class=comments><p>A reader says that the weather was not like this at all where they live.</p></div><footer>All rights</footer></body>"
    )
    assert extract.main_text(html, extract.trained_tree()) == "\n\n".join(article)


def test_mix_meets_its_targets(docs):
    docs = docs.where("doc_id <> 49")  # no target is near a source of one very long text
    rows = mixing.mix_sources(docs).collect()
    sizes = {k: len(words(t)) for k, t in TEXTS.items()}
    assert len(rows) == len(TEXTS) and all(r.size == sizes[r.doc_id] and r.taken <= 2 * r.size for r in rows)
    taken, target = Counter(), {}
    for r in rows:
        taken[r.source_size] += r.taken
        target[r.source_size] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    assert all(t <= 2 * s + 1e-6 and abs(taken[s] - t) <= 60 for s, t in target.items())
    assert sorted(rows) == sorted(mixing.mix_sources(docs.repartition(5)).collect())
    assert mixing.apply_mix(docs).columns == docs.columns


def test_knapsack_reaches_every_reachable_budget():
    counts = {5: 2, 7: 3, 11: 1}
    sums = {5 * a + 7 * b + 11 * c for a in range(3) for b in range(4) for c in range(2)}
    for budget in range(43):
        taken = mixing.bounded_knapsack(counts, budget)
        assert all(taken[s] <= counts[s] for s in taken)
        assert sum(s * n for s, n in taken.items()) == min(sums, key=lambda x: (abs(x - budget), x))


def test_token_counts_are_the_librarys(docs):
    library = sentencepiece.SentencePieceProcessor(model_file=vocabulary_path())
    for r in tokens.count_tokens(docs, vocabulary_path()).collect():
        text = TEXTS[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(library.encode(text)))
    rng = random.Random(4)
    signs = ["a", "the", " ", "  ", "\n", "▁", "é", "日本", "<s>", "</s>", "<unk>", "\t", "🙂", "　", "\0", "<0x0A>"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 12))) for _ in range(5000)]
    counter = tokens.PieceCounter(Path(vocabulary_path()).read_bytes())
    assert list(map(sum, counter.of_texts(texts))) == [len(x) for x in library.encode(texts)]


def test_shards_give_the_texts_back(spark, docs):
    library = sentencepiece.SentencePieceProcessor(model_file=vocabulary_path())
    rows = training_order.write_shards(docs, vocabulary_path(), length=64, per_shard=100).collect()
    shards = {r.path: b"".join(bytes(f.content) for f in spark.read.format("binaryFile").load(r.path).collect()) for r in rows}
    slots = sorted({r.slot for r in rows})
    assert slots == list(range(len(slots)))
    assert sum(map(len, shards.values())) == len(slots) * training_order.stride_of(64)
    for doc_id in TEXTS:
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        ids = b"".join(shards[r.path][r.byte_offset : r.byte_offset + 2 * r.n_ids] for r in pieces)
        own = [*library.encode(TEXTS[doc_id] or ""), library.eos_id()]
        found = np.frombuffer(ids, "<u2").tolist()
        # The pieces of the document that comes twice lie among one another.
        assert Counter(found) == Counter(own * 2) if doc_id == 3 else found == own


def test_training_order_is_the_same_however_documents_are_partitioned(spark, docs, monkeypatch):
    monkeypatch.setattr(training_order, "PART_BYTES", 50_000)

    def shards(n):
        rows = training_order.write_shards(docs.repartition(n), vocabulary_path(), length=64, per_shard=100).drop("path").collect()
        return sorted(rows, key=str)

    assert shards(2) == shards(5)


@pytest.mark.parametrize("n", [1, 2, 5, 64, 1000])
def test_slots_are_a_permutation(n):
    slots = training_order.feistel_slots(np.arange(n), n, key=7)
    assert sorted(slots.tolist()) == list(range(n))
    assert n < 64 or slots.tolist() != training_order.feistel_slots(np.arange(n), n, key=8).tolist()


def test_scores(docs):
    rows = language_model.score_texts(docs, language_model.tenth_held_out(F.col("doc_id"))).collect()
    held = {k: zlib.crc32(str(k).encode()) % 10 == 0 for k in TEXTS}
    counts = Counter(t for k, text in [*TEXTS.items(), (3, TEXTS[3])] if not held[k] for t in language_model.tokens_of(text))
    n = sum(counts.values())
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        own = language_model.tokens_of(TEXTS[r.doc_id])
        base = sum(log10((counts[t] + 0.1) / (n + 0.1 * (len(counts) + 1))) for t in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(own), sum(t in counts for t in own), n)
        assert r.base_score == pytest.approx(base) and r.score < 0


def plain_scores(texts: list[tuple[str, bool]]) -> list[float]:
    """The scores by one count for each context, without ranges, sorted words or tables."""
    model = language_model
    counts, depth, discount = {}, model.DEPTH, model.DISCOUNT

    def steps(tokens):
        """For every byte: the kinds of context that may predict it, longest first, and the byte."""
        before = b" \n"
        for word in tokens:
            spelled = word + b" "
            for j, byte in enumerate(spelled):
                if j < 2:
                    yield [(j, two := (before + spelled[:j])[-2:]), (j, two[-1:]), (j, b"")], byte
                else:
                    two = spelled[j - 2 : j]
                    yield [("word", spelled[:j])] * (j < depth) + [("in", two), ("in", two[-1:]), ("in", b"")], byte
            before = (b" " + word)[-2:]

    known = set()
    for text, held_out in texts:
        if held_out:
            continue
        for contexts, byte in steps(tokens := model.tokens_of(text)):
            for c in contexts:
                if c[0] != "in":
                    counts.setdefault(c, Counter())[byte] += 1
        known.update(tokens)
    for word in known:
        for contexts, byte in steps([word]):
            for c in contexts:
                if c[0] == "in":
                    counts.setdefault(c, Counter())[byte] += 1

    def chance(contexts, byte):
        if not contexts:
            return 1 / 256
        seen = counts.get(contexts[0])
        if not seen:
            return chance(contexts[1:], byte)
        if byte in seen:
            return (seen[byte] - discount) / seen.total()
        return discount * len(seen) / seen.total() * chance(contexts[1:], byte) / (1 - sum(chance(contexts[1:], b) for b in seen))

    def score(text):
        total, so_far, own, left = 0.0, 0, Counter(), steps(tokens := model.tokens_of(text))
        for word in tokens:
            trie = prod(chance(*next(left)) for _ in word + b" ")
            total += log10((model.OWN_SHARE * own[word] + (so_far * (1 - model.OWN_SHARE) + model.OWN_HALF) * trie) / (so_far + model.OWN_HALF))
            own[word] += 1
            so_far += 1
        return total

    return [score(text) for text, _ in texts]


@pytest.mark.parametrize("words_a_range, sent", [(250_000, 250_000), (2, 3), (5, 0)])
def test_scores_equal_a_plain_trie_however_words_are_cut_and_sent(spark, monkeypatch, words_a_range, sent):
    draw = random.Random(4)
    word = lambda: "".join(draw.choices("abé", [5, 3, 1], k=draw.choice([1, 2, 3, 5, 8, 40])))
    rows = [(k, " ".join(word() for _ in range(draw.randrange(30))), k % 4 == 0) for k in range(24)]
    rows += [(24, None, False), (25, "ab" * 60 + " \x00a \x00", False), (26, "Ab ab AB zq", True), (27, "ab" * 59 + "a", True)]
    monkeypatch.setattr(language_model, "RANGE", words_a_range)
    monkeypatch.setattr(language_model, "CANDIDATES", 1)
    monkeypatch.setattr(language_model, "SENT_WORDS", sent)
    docs = spark.createDataFrame(rows, "doc_id long, text string, held boolean")
    score = {r.doc_id: r.score for r in language_model.score_texts(docs, F.col("held")).collect()}
    assert [score[k] for k, _, _ in rows] == pytest.approx(plain_scores([r[1:] for r in rows]), rel=1e-5)


def test_common_lines(docs, spark):
    rows = [(k, f"own line number {k}\n  A line that many sites share \nAnd\n \n", f"s{k}") for k in range(12)]
    rows += [(20 + k, "A line of one site only", "s1") for k in range(12)] + [(40, None, None)]
    out = {r.doc_id: (r.text, r.n_removed) for r in common_lines.drop_common_lines(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()}
    assert out[3] == ("own line number 3\n \n", 2) and out[25] == ("A line of one site only", 0) and out[40] == (None, 0)
    assert {r.n_removed for r in common_lines.drop_common_lines(docs).collect()} == {0}


PAGE = """<html><head><title>Name</title><style>p{}</style></head><body class="has-sidebar"><header><p>Site &amp; name</p></header>
<nav><ul><li><a href="/a>b">Home</a></ul></nav><div class="cookie-notice">We use cookies, and this notice says so at some length.</div>
<article><header><h1>A  heading</h1></header><p>First &eacute;<b>t</b>&eacute;<br>line.<p>Short.<script>var a="</p>";</script>
<section id="comments"><p>A reader's comment on what was said above.</p></section></article><aside>More</aside><footer>&copy; us</footer>"""


def test_main_text(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<p")], "page_id long, url string, html string")
    out = {r.page_id: (r.text, r.n_chars) for r in extract.extract_text(pages).collect()}
    text = "A heading\n\nFirst été line.\n\nShort."
    assert out == {1: (text, len(text)), 2: ("", 0), 3: ("", 0), 4: ("", 0)}


def test_main_text_without_named_surroundings():
    long = "A sentence that goes on for quite a while, as those in the text of a page often do, until it ends at last. " * 2
    page = f'<div><a href="/">Home</a> <a href="/b">News</a></div><div>{long}</div><div>Yes.</div><div>{long}</div><div><a href="/c">Next</a></div>'
    assert extract.main_text(page, extract.trained_tree()) == "\n\n".join([long.strip(), "Yes.", long.strip()])


@pytest.mark.parametrize(
    ("url", "host", "path", "rule", "verdict"),
    [
        ("https://A.Example.NET/en/1?x=/de/", "a.example.net", "/en/1", "example.net/en/", "allow"),
        ("http://example.net/fr/", "example.net", "/fr/", "net/", "block"),
        ("http://notexample.com/de/1", "notexample.com", "/de/1", None, "allow"),
        ("http://www.example.com/de/#top", "www.example.com", "/de/", "example.com/de/", "block"),
        ("http://x.org/fr", "x.org", "/fr", None, "allow"),
        ("http://net", "net", "", None, "allow"),
        ("http://a.spam-farm.example.org/", "a.spam-farm.example.org", "/", None, "block"),
        ("no address", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ],
)
def test_urls(spark, url, host, path, rule, verdict, monkeypatch):
    monkeypatch.setattr(url_filter, "RULES_A_PASS", 3)
    pages = spark.createDataFrame([(1, url, "x")], "page_id long, url string, host string")
    r = url_filter.judge_urls(pages, [*url_filter.SITE_RULES, *url_filter.SPAM_PATTERNS]).first()
    assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id int, text string")
    for out in (
        quality.quality_measures(none), simhash.near_duplicate_groups(none), decontaminate.benchmark_leaks(docs, items), mixing.mix_sources(none),
        tokens.count_tokens(none, vocabulary_path()), training_order.write_shards(none, vocabulary_path()), common_lines.drop_common_lines(none),
        language_model.score_texts(none, F.lit(False)), extract.extract_text(spark.createDataFrame([], "page_id long, url string, html string")),
        url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string"), url_filter.SITE_RULES),
    ):
        assert out.count() == 0


def test_pipeline_runs_through(spark):
    import corpus_pipeline

    out = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert out.count() > 0 and "doc_id" in out.columns
