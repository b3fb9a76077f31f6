"""Rows whose key comes more than once, merged without moving all the others."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.session import written

# Most repeated keys that are sent to every task.
BROADCAST_KEYS = 1_000_000


def merge_repeats(rows: DataFrame, keys: Iterable[str], merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``rows`` with ``merge`` applied to those that share their ``keys`` (NULL equal to NULL) with another row.

    Where few keys repeat, only the keys are moved to find them, and whole rows only for these. Otherwise all
    rows are merged together. ``merge`` keeps the columns and must not depend on rows of other keys. ``rows``
    are read more than once.
    """
    keys = list(keys)
    repeated = written(rows.groupBy(*keys).count().where("count > 1").select(*[F.col(k).alias(f"_{k}") for k in keys]), "repeated-keys")
    n = repeated.count()
    if n == 0:
        return rows
    if n > BROADCAST_KEYS:
        return merge(rows)
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    once = rows.join(F.broadcast(repeated), same, "left_anti")
    return once.unionByName(merge(rows.join(F.broadcast(repeated), same, "left_semi")))
