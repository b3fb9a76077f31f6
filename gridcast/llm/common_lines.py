"""Line deduplication by spread: lines found on many distinct sites are boilerplate, wherever they stand.

A HyperLogLog sketch of the sites of every line is merged by aggregation. Lines far from the threshold are
settled by their sketch; those near it get an exact count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.common import written

# Standard error of the sketches, and how near the threshold, as a factor, their counts are not trusted.
SKETCH_ERROR, NEAR = 0.1, 2.0


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.btrim(line))


def _has_word(line: Column) -> Column:
    return line.rlike(r"[^\x20\x09-\x0D]")


def drop_common_lines(docs: DataFrame, site: str = "source", min_sites: int = 10) -> DataFrame:
    """``doc_id``, ``text`` without the lines that ``min_sites`` distinct sites or more have, and ``n_removed``.

    Lines are compared without the spaces around them; however short they are; blank lines
    always stay. A NULL site counts as one site. NULL texts stay NULL and lose nothing; repeated rows are
    cleaned alike.
    """
    text = F.col("text").cast("string")
    packed = docs.select("doc_id", text.alias("text"), F.coalesce(docs[site].cast("string"), F.lit("\0")).alias("site"))
    worded = F.filter(F.split("text", "\n"), _has_word)
    lines = written(
        packed.select("doc_id", "site", F.explode(F.array_distinct(F.transform(worded, _line_hash))).alias("line")),
        "lines",
    )
    spread = lines.groupBy("line").agg(F.approx_count_distinct("site", SKETCH_ERROR).alias("sites")).where(F.col("sites") >= min_sites / NEAR)
    spread = written(spread, "line-spread")
    near = spread.where(F.col("sites") < min_sites * NEAR).select("line")
    exact = lines.join(near, "line", "left_semi").select("line", "site").distinct().groupBy("line").count()
    common = spread.where(F.col("sites") >= min_sites * NEAR).select("line").unionByName(
        exact.where(F.col("count") >= min_sites).select("line")
    )
    marked = lines.join(common, "line").groupBy("doc_id").agg(F.collect_set("line").alias("common"))
    joined = packed.join(marked, "doc_id", "left")
    kept = F.filter(F.split("text", "\n"), lambda x: ~(F.array_contains("common", _line_hash(x)) & _has_word(x)))
    split = joined.select("doc_id", "text", F.when(F.col("common").isNotNull(), kept).alias("kept"))
    return split.select(
        "doc_id",
        F.when(F.col("kept").isNull(), F.col("text")).otherwise(F.array_join("kept", "\n")).alias("text"),
        F.when(F.col("kept").isNull(), 0).otherwise(F.size(F.split("text", "\n")) - F.size("kept")).cast("long").alias("n_removed"),
    )
