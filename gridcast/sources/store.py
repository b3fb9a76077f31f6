"""The service tables and the model store as Parquet tables under one folder.

Every table is partitioned by year. Appends add files; a change of stored rows overwrites just the years it
touches, and a replace overwrites the whole table, both by Spark's own writers. A table has one writer at a
time: two jobs that change the same table at once must be kept apart by whoever schedules them. Readers
should open a table again after it was written.

Writes check the table rules first (not-null keys, unique keys, the weekly forecast's source domain) and
write nothing when a check fails.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.schema import (
    MODEL_SCHEMA,
    SERVICE_TABLES,
    SOURCES,
    TABLE_KEYS,
    TABLE_SCHEMAS,
    LOCATION,
)
from gridcast.session import checkpoint_root, written

NULL_KEY, DUPLICATE_KEY, BAD_SOURCE = "null_key", "duplicate_key", "bad_source"
ON_CONFLICT = ("error", "ignore", "replace")


class TableRuleError(ValueError):
    """A batch breaks the table's rules; nothing was written."""


class KeyConflictError(ValueError):
    """A batch holds keys that are already stored and the conflict rule is ``error``; nothing was written."""


@dataclass
class WriteResult:
    table: str
    n_added: int
    n_replaced: int


def violations(df: DataFrame, keys: Iterable[str], check_source: bool = False) -> DataFrame:
    """Rows breaking the table rules, one row per broken rule and key with ``n_rows``.

    ``null_key``: a key column is NULL. ``bad_source``: ``source`` is not one of
    the two allowed tags exactly. ``duplicate_key``: two or more rows share a
    key. One aggregation on the key, with a map-side partial step, finds all three.
    """
    keys = list(keys)
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    bad = ~F.coalesce(F.col("source").isin(*SOURCES), F.lit(False)) if check_source else F.lit(False)
    per_key = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(bad, 1)).alias("_n_bad"),
        F.bool_or(null_key).alias("_null"),
    )
    rules = F.array(
        F.when(F.col("_null"), F.struct(F.lit(NULL_KEY).alias("rule"), F.col("_n").alias("n_rows"))),
        F.when(F.col("_n_bad") > 0, F.struct(F.lit(BAD_SOURCE).alias("rule"), F.col("_n_bad").alias("n_rows"))),
        F.when(F.col("_n") > 1, F.struct(F.lit(DUPLICATE_KEY).alias("rule"), F.col("_n").alias("n_rows"))),
    )
    found = per_key.select(*keys, F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("_r"))
    return found.select(F.col("_r.rule").alias("rule"), *keys, F.col("_r.n_rows").alias("n_rows"))


# The year that a row is stored under; tables without a period keep all rows under year 0.
YEAR = "stored_year"


class TableStore:
    """Parquet tables under one root folder, with one writer for each table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        checkpoint_root(spark)

    # -- layout -------------------------------------------------------------
    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        """True once a table has been written completely."""
        marker = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.table_dir(name), "_SUCCESS")
        return marker.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)

    def schema(self, name: str) -> T.StructType:
        if name in TABLE_SCHEMAS:
            return TABLE_SCHEMAS[name]
        if name == "models":
            return MODEL_SCHEMA
        raise ValueError(f"unknown table {name!r}")

    def keys(self, name: str) -> tuple[str, ...]:
        return TABLE_KEYS.get(name, LOCATION)

    def _with_year(self, name: str, df: DataFrame) -> DataFrame:
        """``df``, which has the table's keys, with the year that each row is stored under."""
        keys = self.keys(name)
        year = F.year("date") if "date" in keys else F.col("year") if "year" in keys else F.lit(0)
        return df.withColumn(YEAR, year.cast("int"))

    # -- reads --------------------------------------------------------------
    def _stored(self, name: str) -> DataFrame:
        if not self.exists(name):
            raise FileNotFoundError(f"table {name!r} does not exist under {self.root}")
        return self.spark.read.schema(T.StructType([*self.schema(name).fields, T.StructField(YEAR, T.IntegerType())])).parquet(self.table_dir(name))

    def read(self, name: str) -> DataFrame:
        """Every row of a table; a missing table is an error."""
        return self._stored(name).drop(YEAR)

    def is_empty(self, name: str) -> bool | None:
        if not self.exists(name):
            return None
        return self.read(name).limit(1).count() == 0

    # -- writes -------------------------------------------------------------
    def _batch(self, name: str, df: DataFrame, check: bool = True) -> DataFrame:
        """``df`` in the table's schema, computed once and checked against the table's rules."""
        batch = written(df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema(name).fields]), f"{name}-batch")
        if check:
            bad = violations(batch, self.keys(name), check_source=(name == "weekly_forecast")).limit(5).collect()
            if bad:
                raise TableRuleError(f"{name}: {[r.asDict() for r in bad]}")
        return batch

    def _write(self, name: str, rows: DataFrame, mode: str, years: str = "static") -> None:
        """Rows in ranges of year, location and period: few files for each year, whose statistics let readers skip most."""
        order = [YEAR, *LOCATION, *[c for c in self.keys(name) if c not in LOCATION]]
        ranged = self._with_year(name, rows).repartitionByRange(*order).sortWithinPartitions(*order)
        ranged.write.mode(mode).option("partitionOverwriteMode", years).partitionBy(YEAR).parquet(self.table_dir(name))

    def create(self, name: str) -> bool:
        """Create an empty table if missing; True when it was created."""
        if self.exists(name):
            return False
        self._write(name, self.spark.createDataFrame([], self.schema(name)), "errorifexists")
        return True

    def create_tables(self, names: Iterable[str] = SERVICE_TABLES) -> list[str]:
        return [n for n in names if self.create(n)]

    def replace(self, name: str, df: DataFrame, check: bool = True) -> WriteResult:
        """Replace every row. The new rows are computed and checked before the old ones go, so ``df`` may read the table."""
        batch = self._batch(name, df, check)
        self._write(name, batch, "overwrite")
        return WriteResult(name, batch.count(), 0)

    def truncate(self, name: str) -> WriteResult:
        return self.replace(name, self.spark.createDataFrame([], self.schema(name)), check=False)

    def append(self, name: str, df: DataFrame, on_conflict: str = "error") -> WriteResult:
        """Insert a batch under the table's key.

        ``error`` writes nothing and raises :class:`KeyConflictError` if any
        batch key is stored; ``ignore`` adds only new keys; ``replace`` adds
        new keys and overwrites stored ones with the batch's values.
        """
        if on_conflict not in ON_CONFLICT:
            raise ValueError(f"on_conflict must be one of {ON_CONFLICT}")
        self.create(name)
        batch, keys = self._batch(name, df), list(self.keys(name))
        stored_keys = self._same_years(name, batch).select(*keys)
        n_batch, n_clash = batch.count(), batch.join(stored_keys, keys, "left_semi").count()
        if n_clash and on_conflict == "error":
            raise KeyConflictError(f"{name}: {n_clash} batch keys are already stored")
        if n_clash and on_conflict == "replace":
            self.restate(name, batch, batch)
            return WriteResult(name, n_batch - n_clash, n_clash)
        if n_batch > n_clash:
            self._write(name, batch.join(stored_keys, keys, "left_anti") if n_clash else batch, "append")
        return WriteResult(name, n_batch - n_clash, 0)

    def _years(self, name: str, df: DataFrame) -> set[int]:
        return {r[0] for r in self._with_year(name, df).select(YEAR).distinct().collect()}

    def _same_years(self, name: str, rows: DataFrame) -> DataFrame:
        """Stored rows of the years in which ``rows`` lie; files of other years are not read."""
        return self._stored(name).where(F.col(YEAR).isin(*self._years(name, rows))).drop(YEAR)

    def restate(self, name: str, keys: DataFrame, rows: DataFrame) -> None:
        """Remove the stored rows of ``keys`` and add ``rows``, overwriting only the years in which these lie."""
        by, columns = list(self.keys(name)), self.schema(name).names
        touched = keys.select(*by).unionByName(rows.select(*by))
        kept = self._same_years(name, touched).join(touched, by, "left_anti")
        restated = written(kept.unionByName(rows.select(*columns)), f"{name}-restated")
        if self._years(name, touched) - self._years(name, restated):
            # A year without any row left has nothing to overwrite it with.
            self.replace(name, self.read(name).join(touched, by, "left_anti").unionByName(rows.select(*columns)))
        else:
            self._write(name, restated, "overwrite", years="dynamic")

    def upsert(self, name: str, df: DataFrame) -> WriteResult:
        return self.append(name, df, on_conflict="replace")

    # -- side tables --------------------------------------------------------
    def write_side_table(self, name: str, df: DataFrame) -> None:
        """Write a job's auxiliary output (quarantine, gap lists) in place of that of the last run."""
        df.write.mode("overwrite").parquet(self.table_dir(name))

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """``df`` written as a side table and read back, so that what follows does not repeat its work."""
        self.write_side_table(name, df)
        return self.read_side_table(name)

    def append_side_table(
        self, name: str, df: DataFrame, keys: Iterable[str], time: str | None = None, among: Column | None = None
    ) -> None:
        """Append rows whose ``keys`` are not in the side table yet, so a replayed batch adds nothing.

        ``time`` names a column in which repeated rows agree; stored rows outside the batch's span of it are not read.
        ``among`` is a condition that all rows of the batch meet, and so do stored rows that they repeat; others are not read.
        """
        keys, rows = list(keys), df.dropDuplicates(list(keys))
        if self.exists(name):
            stored = self.read_side_table(name)
            if among is not None:
                stored = stored.where(among)
            if time:
                rows = written(rows, f"{name}-batch")
                stored = stored.where(F.col(time).between(*rows.agg(F.min(time), F.max(time)).first()))
            rows = rows.join(stored.select(*keys), keys, "left_anti")
        rows.write.mode("append").parquet(self.table_dir(name))

    def read_side_table(self, name: str) -> DataFrame:
        if not self.exists(name):
            raise FileNotFoundError(f"side table {name!r} does not exist under {self.root}")
        return self.spark.read.parquet(self.table_dir(name))

    # -- status -------------------------------------------------------------
    def status(self, names: Iterable[str] = SERVICE_TABLES) -> DataFrame:
        """Per table: exists, is empty (NULL when missing), and whether a bootstrap is needed.

        A bootstrap is needed when any daily table or weekly history is missing
        or empty; the weekly forecast is filled later and never triggers one.
        """
        rows = []
        for n in names:
            ex = self.exists(n)
            rows.append((n, ex, self.is_empty(n) if ex else None))
        needs = any((not ex) or empty for n, ex, empty in rows if n != "weekly_forecast")
        schema = "table_name string, exists boolean, is_empty boolean, needs_bootstrap boolean"
        return self.spark.createDataFrame([(n, ex, em, needs) for n, ex, em in rows], schema)
