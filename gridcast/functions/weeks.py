"""Week labels and calendar arithmetic as Spark column expressions.

Two week modes exist. ``iso`` weeks run Monday to Sunday and carry the ISO
week-numbering year and week. ``legacy`` weeks keep the older
labelling: each date belongs to the bucket that ends on the first Sunday
strictly after it (so buckets really run Sunday to Saturday), labelled by that
Sunday's calendar year and ISO week number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO = "iso"
LEGACY = "legacy"
WEEK_MODES = (ISO, LEGACY)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_week_start(date: Column | str) -> Column:
    """Monday of the ISO week containing ``date``."""
    return F.trunc(_col(date), "week")


def iso_week_end(date: Column | str) -> Column:
    """Sunday on or after ``date`` (the date itself when it is a Sunday)."""
    return F.date_add(iso_week_start(date), 6)


def iso_year(date: Column | str) -> Column:
    return F.extract(F.lit("YEAROFWEEK"), _col(date)).cast("int")


def iso_week(date: Column | str) -> Column:
    return F.weekofyear(_col(date)).cast("int")


def legacy_week_end(date: Column | str) -> Column:
    """First Sunday strictly after ``date``; a Sunday moves to the next one."""
    return F.next_day(_col(date), "Sun")


def legacy_year(date: Column | str) -> Column:
    return F.year(legacy_week_end(date)).cast("int")


def legacy_week(date: Column | str) -> Column:
    return F.weekofyear(legacy_week_end(date)).cast("int")


def week_key(year: Column | str, week: Column | str) -> Column:
    """A (year, week) pair encoded as ``year * 100 + week`` so that it orders as the pair."""
    return (_col(year) * 100 + _col(week)).cast("int")


def week_start(year: Column | str, week: Column | str) -> Column:
    """Monday of ISO week ``week`` of ISO year ``year``; NULL when that week does not exist.

    ISO week 1 is the week holding January 4th. Week 53 exists only in years
    whose December 28th falls in week 53.
    """
    y = _col(year).cast("int")
    w = _col(week).cast("int")
    valid = (
        y.isNotNull()
        & w.isNotNull()
        & (y >= 1)
        & (y <= 9998)
        & (w >= 1)
        & (w <= 53)
    )
    jan4 = F.make_date(y, F.lit(1), F.lit(4))
    monday = F.date_add(F.trunc(jan4, "week"), (w - 1) * 7)
    weeks_in_year = F.weekofyear(F.make_date(y, F.lit(12), F.lit(28)))
    return F.when(valid, F.when(w <= weeks_in_year, monday))


def week_label(monday: Column | str) -> tuple[Column, Column]:
    """ISO (year, week) of a Monday."""
    return iso_year(monday), iso_week(monday)


def format_week(year: Column | str, week: Column | str) -> Column:
    """``YYYY-WW`` text of a (year, week) pair."""
    return F.format_string("%04d-%02d", _col(year), _col(week))


def history_cutoff(as_of: Column | str) -> Column:
    """Last day served from history: two days before the service day."""
    return F.date_sub(_col(as_of), 2)


def previous_week_start(as_of: Column | str) -> Column:
    """Monday of the Monday-to-Sunday week before the week containing ``as_of``."""
    return F.date_sub(iso_week_start(as_of), 7)


def as_date(value) -> Column:
    """A literal date from ``YYYY-MM-DD`` text, a ``datetime.date`` or a column."""
    if isinstance(value, Column):
        return value.cast("date")
    return F.lit(str(value)).cast("date")
