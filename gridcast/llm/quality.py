"""Quality rules: a threshold table compiled into one projection of built-in functions.

Every rule names a measure of the text and the range it must lie in. The measures are Spark column
expressions, so the whole table is one pass over the documents without shuffles or Python.
A NULL or blank text has no words and fails; equal texts get equal verdicts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.common import BLANKS, words_of

SYMBOLS = "#*$%&|<>"

# Frequent function words of English, French, Spanish and German.
STOP_WORDS = (
    "the of and to in is it that for with as on was by this are be at from or an a "
    "le la les de des du et un une que qui en dans pour par sur au est "
    "el los las y con del se para der die das und ist von mit den dem zu sich ein eine im nicht auf für"
).split()


class Rule(NamedTuple):
    """A document passes when ``low <= measure <= high``; None leaves a side open."""

    measure: str
    low: float | None
    high: float | None


# Floors a document must reach before the ratios mean anything.
BASE_RULES = (Rule("n_words", 50, None), Rule("repeat_word_pct", None, 50))

RATIO_RULES = (
    Rule("mean_word_chars", 2.5, 12),
    Rule("symbols_per_word", None, 0.1),
    Rule("stop_word_ratio", 0.06, None),
    Rule("capital_word_ratio", None, 0.5),
    Rule("dup_line_ratio", None, 0.5),
)


def _passes(rules: Sequence[Rule], measures: Column) -> Column:
    """One boolean expression for a threshold table over a struct of measures."""
    verdict = F.lit(True)
    for name, low, high in rules:
        if low is not None:
            verdict = verdict & (measures[name] >= F.lit(low))
        if high is not None:
            verdict = verdict & (measures[name] <= F.lit(high))
    return verdict


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it.

    A filter on the verdict is pushed below plain projections, which would copy the whole
    expression into every place that refers to it.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _n_chars_of(text: Column, chars: str) -> Column:
    return F.char_length(text) - F.char_length(F.translate(text, chars, ""))


def _repeat_words(words: Column) -> Column:
    """Words covered by three-word windows that occur twice or more.

    Windows are compared by hash. Sorted hashes put equal windows side by side, so no pairs are
    formed, and texts without a repeat are not sorted at all.
    """

    def covered(windows: Column) -> Column:
        repeated = F.filter(
            windows,
            lambda w, i: (w["h"] == F.get(windows, i - 1)["h"]) | (w["h"] == F.get(windows, i + 1)["h"]),
        )
        return F.size(F.array_distinct(F.flatten(F.transform(repeated, lambda w: F.array(w["i"], w["i"] + 1, w["i"] + 2)))))

    def count(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_let(ordered, covered))

    hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
    )
    return F.when(F.size(words) < 3, 0).otherwise(_let(hashes, count))


def _counts(text: Column, words: Column, lines: Column) -> Column:
    long = lambda c, name: c.cast("long").alias(name)
    return F.struct(
        long(F.size(words), "n_words"),
        long(F.char_length(F.translate(text, BLANKS, "")), "word_chars"),
        long(_n_chars_of(text, SYMBOLS), "n_symbols"),
        long(F.size(lines) - F.size(F.array_distinct(lines)), "n_dup_lines"),
        long(_repeat_words(words), "n_repeat_words"),
        long(F.size(lines), "n_lines"),
        long(F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))), "n_stop_words"),
        long(F.size(F.filter(words, lambda w: (F.length(w) > 1) & (F.upper(w) == w) & (F.lower(w) != w))), "n_capital_words"),
    )


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _ratios(c: Column) -> Column:
    per_word = F.greatest(c["n_words"], F.lit(1))
    return F.struct(
        *[c[name].alias(name) for name in COUNTS],
        (100 * c["n_repeat_words"] / per_word).alias("repeat_word_pct"),
        (c["word_chars"] / per_word).alias("mean_word_chars"),
        (c["n_symbols"] / per_word).alias("symbols_per_word"),
        (c["n_stop_words"] / per_word).alias("stop_word_ratio"),
        (c["n_capital_words"] / per_word).alias("capital_word_ratio"),
        (c["n_dup_lines"] / F.greatest(c["n_lines"], F.lit(1))).alias("dup_line_ratio"),
    )


def quality_verdict(text: Column, rules: Sequence[Rule] = RATIO_RULES) -> Column:
    """A struct of the counts of a text, ``base_failed``, the verdict ``kept`` and the measures behind it."""

    def judged(m: Column) -> Column:
        base = _passes(BASE_RULES, m)
        return F.struct(
            *[m[name].alias(name) for name in COUNTS],
            (~base).alias("base_failed"),
            (base & _passes(rules, m)).alias("kept"),
            *[m[r.measure].alias(r.measure) for r in rules if r.measure not in COUNTS],
        )

    def of_text(t: Column) -> Column:
        lines = F.filter(F.split(t, "\n"), lambda x: F.length(F.btrim(x, F.lit(BLANKS))) > 0)
        return _let(words_of(t), lambda w: _let(lines, lambda x: _let(_counts(t, w, x), lambda c: _let(_ratios(c), judged))))

    return _let(F.coalesce(text, F.lit("")), of_text)


def quality_measures(docs: DataFrame, rules: Sequence[Rule] = RATIO_RULES) -> DataFrame:
    """``doc_id`` with the counts, verdicts and measures of every document's whole text."""
    return docs.select("doc_id", quality_verdict(F.col("text"), rules).alias("verdict")).select("doc_id", "verdict.*")


def passes_quality(docs: DataFrame, rules: Sequence[Rule] = RATIO_RULES) -> DataFrame:
    """The documents that the rules keep, with all their columns."""
    return docs.where(quality_verdict(docs["text"], rules)["kept"])
