"""Parsing of request text into period selectors and metric lists, as column expressions.

Date selectors: one date, a comma set, or a ``start:end`` range. The colon
wins over the comma; parts are trimmed; dates are year-month-day with a
four-digit year and optional zero padding, and must exist on the calendar.

Week selectors: ``YYYY-WW`` with a year from 1900 to 2099 and a two-digit
week from 01 to 53; a comma list (spaces allowed only after a comma) or a
range with optional spaces around the colon. Weeks are encoded as
``year * 100 + week`` so that integers order like (year, week) pairs.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridcast.schema import METRICS

SINGLE, LIST, RANGE, INVALID = "single", "list", "range", "invalid"

_DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
_WEEK = r"(19|20)[0-9]{2}-(0[1-9]|[1-4][0-9]|5[0-3])"
_WEEK_SINGLE = rf"^{_WEEK}$"
_WEEK_LIST = rf"^{_WEEK}(, *{_WEEK})+$"
_WEEK_RANGE = rf"^{_WEEK} *: *{_WEEK}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(text: Column) -> Column:
    """A date from trimmed ``yyyy-M-d`` text, NULL when malformed or not on the calendar."""
    return F.when(text.rlike(_DATE_TEXT), F.try_to_date(text, "yyyy-M-d"))


def date_selector_parts(selector: Column | str) -> dict[str, Column]:
    """The pieces a date selector is judged on, each computed from the trimmed text."""
    s = F.trim(_col(selector))
    colon = F.instr(s, ":")
    return {
        "_s": s,
        "_colon": colon,
        "_start": parse_date(F.trim(F.substring_index(s, ":", 1))),
        "_end": parse_date(F.trim(F.substring(s, colon + 1, F.length(s)))),
        "_parts": F.transform(F.split(s, ","), lambda x: parse_date(F.trim(x))),
        "_single": parse_date(s),
    }


def date_selector_from_parts(p: dict[str, Column]) -> Column:
    """Struct ``(form, items, start, end)`` from :func:`date_selector_parts` columns."""
    s, colon, start, end, parts, single = (p[k] for k in ("_s", "_colon", "_start", "_end", "_parts", "_single"))
    list_ok = F.forall(parts, lambda d: d.isNotNull())
    form = (
        F.when(s.isNull(), F.lit(INVALID))
        .when(colon > 0, F.when(start.isNotNull() & end.isNotNull(), F.lit(RANGE)).otherwise(F.lit(INVALID)))
        .when(F.instr(s, ",") > 0, F.when(list_ok, F.lit(LIST)).otherwise(F.lit(INVALID)))
        .when(single.isNotNull(), F.lit(SINGLE))
        .otherwise(F.lit(INVALID))
    )
    items = F.when(form == LIST, F.array_sort(F.array_distinct(parts))).when(form == SINGLE, F.array(single))
    return F.struct(
        form.alias("form"),
        items.alias("items"),
        F.when(form == RANGE, start).alias("start"),
        F.when(form == RANGE, end).alias("end"),
    )


def parse_date_selector(selector: Column | str) -> Column:
    """Struct ``(form, items, start, end)`` for raw date selector text.

    ``items`` holds the distinct dates of a single or list selector in
    ascending order; ``start`` and ``end`` are a range's parsed ends, not
    reordered. Any unparsable part makes the whole selector ``invalid``.
    For a DataFrame, :func:`with_date_selector` computes the same struct
    with every part evaluated once.
    """
    return date_selector_from_parts(date_selector_parts(selector))


def with_date_selector(df, selector: str, out: str = "sel"):
    """``df`` plus a parsed date selector column.

    The trimmed text, its parts and the parsed pieces are computed in
    successive projections, so each is evaluated once per row instead of
    being repeated inside every branch of the final struct.
    """
    trimmed = df.select("*", F.trim(F.col(selector)).alias("_s"))
    s = F.col("_s")
    cut = trimmed.select(
        "*",
        F.instr(s, ":").alias("_colon"),
        F.trim(F.substring_index(s, ":", 1)).alias("_a"),
        F.trim(F.substring(s, F.instr(s, ":") + 1, F.length(s))).alias("_b"),
    )
    pieces = cut.select(
        "*",
        parse_date(F.col("_a")).alias("_start"),
        parse_date(F.col("_b")).alias("_end"),
        F.transform(F.split(s, ","), lambda x: parse_date(F.trim(x))).alias("_parts"),
        parse_date(s).alias("_single"),
    )
    names = ("_s", "_colon", "_start", "_end", "_parts", "_single")
    parsed = date_selector_from_parts({k: F.col(k) for k in names})
    return pieces.select(*[F.col(c) for c in df.columns], parsed.alias(out))


def _week_code(text: Column) -> Column:
    return F.regexp_replace(text, "-", "").cast("int")


def parse_week_selector(selector: Column | str) -> Column:
    """Struct ``(form, items, start, end)`` for raw week selector text, weeks as ``year*100+week``."""
    s = F.trim(_col(selector))
    codes = F.transform(F.regexp_extract_all(s, F.lit(r"([0-9]{4}-[0-9]{2})"), 1), _week_code)
    form = (
        F.when(s.isNull(), F.lit(INVALID))
        .when(s.rlike(_WEEK_SINGLE), F.lit(SINGLE))
        .when(s.rlike(_WEEK_LIST), F.lit(LIST))
        .when(s.rlike(_WEEK_RANGE), F.lit(RANGE))
        .otherwise(F.lit(INVALID))
    )
    return F.struct(
        form.alias("form"),
        F.when(form.isin(SINGLE, LIST), F.array_sort(F.array_distinct(codes))).alias("items"),
        F.when(form == RANGE, F.element_at(codes, 1)).alias("start"),
        F.when(form == RANGE, F.element_at(codes, 2)).alias("end"),
    )


def requested_metrics(metrics: Column | str, available: Iterable[str] = METRICS) -> Column:
    """Array of the metric names requested by ``'all'`` or a comma list.

    Names are trimmed and matched case-sensitively; unknown names are ignored
    and repeats count once. NULL text gives NULL.
    """
    names = list(available)
    text = _col(metrics)
    known = F.array(*[F.lit(n) for n in names])
    listed = F.array_distinct(
        F.filter(F.transform(F.split(text, ","), lambda x: F.btrim(x, F.lit(" \t\n\v\f\r"))), lambda x: F.array_contains(known, x))
    )
    return F.when(text.isNull(), F.lit(None).cast("array<string>")).when(F.trim(text) == "all", known).otherwise(listed)


def metric_names_from_text(text: str, columns: Iterable[str]) -> list[str]:
    """The columns a metrics parameter selects from ``columns``, in their order.

    Applied to a parameter string on the driver, with the same rules as
    :func:`requested_metrics`.
    """
    from gridcast.schema import NON_METRIC_COLUMNS

    metric_cols = [c for c in columns if c not in NON_METRIC_COLUMNS]
    if text is None:
        return []
    if text.strip() == "all":
        return metric_cols
    wanted = {part.strip() for part in text.split(",")}
    return [c for c in metric_cols if c in wanted]
