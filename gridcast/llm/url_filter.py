"""URL filters: many pattern rules, of which each URL is tested against the few that can fit.

Every rule is filed under the rarest word that any URL fitting it must contain. The words of a URL fetch
the rules filed under them, and only those run their regular expressions.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.session import ship_package

TOKEN = re.compile("[0-9A-Za-z]+")
# Rules that one pass over the URLs holds; longer lists take several passes.
RULES_A_PASS = 200_000

# Host rules fit a host, its subdomains and the paths that begin as theirs; the longest one decides.
SITE_RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)
# Patterns, where * stands for any text, decide only where no host rule fits.
SPAM_PATTERNS = (
    ("block", "*.spam-farm.*"),
    ("block", "*.cheap-pills.*"),
    ("block", "*.casino-*"),
    ("block", "*/adserver/*"),
)


def split_url(url: str | None) -> tuple[str, str]:
    """Host, its ASCII capitals lowered, and path; both empty for NULL and without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = re.split("[?#]", rest, maxsplit=1)[0]
    host, slash, path = rest.partition("/")
    return re.sub("[A-Z]+", lambda m: m[0].lower(), host), slash + path


def rule_regex(rule: str) -> re.Pattern:
    """A rule as an expression over a dot, the host and the path."""
    if "*" in rule:
        return re.compile("(?s)" + ".*".join(map(re.escape, rule.split("*"))) + r"\Z")
    return re.compile(r"(?s)[^/]*\." + re.escape(rule))


def sure_tokens(rule: str) -> list[str]:
    """Words that every fitting URL has as whole words: those with another sign on both sides."""
    out = []
    for part in (rule.split("*") if "*" in rule else ["." + rule]):
        out += [m[0] for m in TOKEN.finditer(part) if m.start() > 0 and m.end() < len(part)]
    return out


class RuleIndex:
    def __init__(self, rules: Sequence[tuple[str, str]], frequency: Mapping[str, int]):
        self.under, self.anywhere = defaultdict(list), []
        for action, rule in rules:
            entry = (("*" not in rule, len(rule), action == "allow", rule), action, rule_regex(rule))
            tokens = sure_tokens(rule)
            home = self.under[min(tokens, key=lambda t: (frequency.get(t, 0), t))] if tokens else self.anywhere
            home.append(entry)

    def best(self, subject: str) -> tuple | None:
        """Host rules come before patterns, long rules before short ones, and allow before block."""
        candidates = [*self.anywhere, *(e for t in set(TOKEN.findall(subject)) for e in self.under.get(t, ()))]
        return max((e[:2] for e in candidates if e[2].match(subject)), default=None)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], otherwise: str = "allow", key: str = "page_id") -> DataFrame:
    """``key``, ``host``, ``path``, ``rule``, ``verdict`` and ``pattern`` for every row's ``url``.

    ``rule`` is the host rule that decided, ``pattern`` the pattern that did where no host rule fits;
    ``otherwise`` is the verdict where neither does, as for NULL. Repeated rows are judged alike.
    """
    ship_package(pages.sparkSession)
    urls = pages.select(F.col(key), F.col("url").cast("string").alias("url"))
    wanted = sorted({t for _, r in rules for t in sure_tokens(r)})
    words = urls.select(F.explode(F.array_distinct(F.split("url", "[^0-9A-Za-z]+"))).alias("token"))
    known = pages.sparkSession.createDataFrame([(t,) for t in wanted], "token string")
    frequency = {r.token: r["count"] for r in words.groupBy("token").count().join(known, "token").collect()}
    key_type = pages.schema[key].dataType.simpleString()
    rank = "host_rule boolean, length int, allows boolean, found string, action string"
    out = urls.select(F.col(key).alias("key"), "url", *[F.lit(None).cast(c.split()[1]).alias(c.split()[0]) for c in rank.split(", ")])
    for start in range(0, len(rules), RULES_A_PASS):
        mine = pages.sparkSession.sparkContext.broadcast((list(rules[start : start + RULES_A_PASS]), frequency))

        def run(batches: Iterator[pd.DataFrame], mine=mine) -> Iterator[pd.DataFrame]:
            index = RuleIndex(*mine.value)
            for b in batches:
                rows = []
                for k, url, *old, action in b.itertuples(index=False, name=None):
                    host, path = split_url(url)
                    best = index.best(f".{host}{path}") if host or path else None
                    if action is not None:
                        best = max(filter(None, (best, (tuple(old), action))))
                    rows.append((k, url, *(best[0] if best else (None,) * 4), best[1] if best else None))
                yield pd.DataFrame(rows, columns=b.columns).astype({"length": "Int32", "host_rule": "boolean", "allows": "boolean"})

        out = out.mapInPandas(run, f"key {key_type}, url string, {rank}")
    rest = F.when(F.col("url").contains("://"), F.expr("substring(url, locate('://', url) + 3)")).otherwise("")
    bare = F.regexp_replace(rest, r"(?s)[?#].*\z", "")
    host = F.regexp_replace(bare, r"(?s)/.*\z", "")
    return out.withColumns({"bare": F.coalesce(bare, F.lit("")), "host": F.coalesce(host, F.lit(""))}).select(
        F.col("key").alias(key),
        F.translate("host", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("host"),
        F.expr("substring(bare, length(host) + 1)").alias("path"),
        F.when(F.col("host_rule"), F.col("found")).alias("rule"),
        F.coalesce("action", F.lit(otherwise)).alias("verdict"),
        F.when(~F.col("host_rule"), F.col("found")).alias("pattern"),
    )
