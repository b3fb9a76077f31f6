"""Mixing sources to target weights by fitting each source's budget with whole documents.

A source's target in words is filled with as many full rounds of its documents as fit. What is left is
a subset-sum problem over the number of documents of each exact size: an even share of every size first,
then bounded-knapsack dynamic programming closes the gap. Which documents of a size are taken follows a
seeded order, so a rerun takes the same ones.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import floor

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.common import words_of, written

# Words of a budget that are left to the exact fit.
FIT_WORDS = 20_000


def source_targets(sizes: Mapping, weights: Mapping, share: float, max_repeats: float) -> dict:
    """Words wanted of each source: ``share`` of all words dealt by weight.

    No source gives more than ``max_repeats`` times its size; what it cannot give goes to the others.
    """
    targets = {s: 0.0 for s in sizes}
    open_, rest = [s for s in sizes if weights[s] > 0], share * sum(sizes.values())
    while open_:
        per_weight = rest / sum(weights[s] for s in open_)
        full = [s for s in open_ if per_weight * weights[s] > max_repeats * sizes[s]]
        if not full:
            return targets | {s: per_weight * weights[s] for s in open_}
        for s in full:
            targets[s] = float(max_repeats * sizes[s])
            rest -= targets[s]
        open_ = [s for s in open_ if s not in full]
    return targets


def bounded_knapsack(counts: dict[int, int], budget: int) -> dict[int, int]:
    """How many items of each size to take so that their sum comes as near to ``budget`` as possible.

    Reachable sums are the bits of an integer; counts are split into powers of two.
    """
    reached, steps = 1, []
    most = budget + max(counts, default=0)
    mask = (1 << (most + 1)) - 1
    for size, n in sorted(counts.items(), key=lambda x: (-x[1], x[0])):
        k = 1
        n = min(n, most // size)
        while n > 0 and not reached >> budget & 1:
            k = min(k, n)
            steps.append((size, k, reached))
            reached = (reached | reached << (size * k)) & mask
            n, k = n - k, 2 * k
    below, above = (reached & ((2 << budget) - 1)).bit_length() - 1, reached >> budget
    over = (above & -above).bit_length() - 1 if above else most
    left, taken = (below if budget - below <= over else budget + over), {}
    for size, k, before in reversed(steps):
        if not before >> left & 1:
            taken[size] = taken.get(size, 0) + k
            left -= size * k
    return taken


def fit_budget(counts: dict[int, int], budget: int) -> dict[int, int]:
    """Documents to take of each size, so that together they come near ``budget`` words."""
    total = sum(s * n for s, n in counts.items())
    if budget <= 0 or not total:
        return {}
    taken = {s: n * min(budget, total) // total for s, n in counts.items()}
    left = budget - sum(s * n for s, n in taken.items())
    for size in sorted(counts, reverse=True):
        more = min(counts[size] - taken[size], max(0, left - FIT_WORDS) // size)
        taken[size] += more
        left -= more * size
    # Here ``left`` is within the exact fit's reach, or all documents are taken.
    rest = {s: n - taken[s] for s, n in counts.items() if n > taken[s] and s <= left + FIT_WORDS}
    for size, n in bounded_knapsack(rest, min(left, 2 * FIT_WORDS + max(counts))).items():
        taken[size] += n
    return taken


def mix_sources(
    docs: DataFrame, weights: Mapping | None = None, cycle: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5, max_repeats: float = 2.0, seed: int = 0,
) -> DataFrame:
    """How often the mix takes every document: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``copies``.

    Sizes are words. ``weights`` names the weight of each source (missing: 0); without it, sources in
    code-point order, NULL last, get the weights of ``cycle`` in turn. One row per source comes to the
    driver, as a mix is set for named sources; no other table does. Blank texts have size 0 and are
    taken as filler of no weight in every full round.
    """
    order_key = F.xxhash64("doc_id", F.lit(seed))
    sized = written(
        docs.select("doc_id", F.col("source").cast("string"), F.size(words_of(F.col("text"))).cast("long").alias("size"))
        .withColumns({"draw": order_key, "lot": F.shiftrightunsigned(order_key, 58)}),
        "mix-sizes",
    )
    sizes = {r.source: r.n for r in sized.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    wanted = {s: weights.get(s, 0) for s in names} if weights is not None else {s: cycle[k % len(cycle)] for k, s in enumerate(names)}
    targets = source_targets(sizes, wanted, share, max_repeats)
    rounds = {s: min(floor(max_repeats), floor(targets[s] / sizes[s] + 1e-9)) if sizes[s] else 0 for s in names}
    plan = docs.sparkSession.createDataFrame(
        [(s, sizes[s], targets[s], rounds[s], round(targets[s] - rounds[s] * sizes[s])) for s in names] or [],
        "source string, source_size long, target double, rounds int, budget long",
    )

    lots = sized.where("size > 0").groupBy("source", "size", "lot").agg(F.count("*").alias("n"))
    by_size = lots.groupBy("source", "size").agg(F.sum("n").alias("n"))

    def choose(pdf: pd.DataFrame) -> pd.DataFrame:
        taken = fit_budget(dict(zip(pdf["size"].tolist(), pdf["n"].tolist())), int(pdf.budget.iloc[0]))
        return pdf[["source", "size"]].assign(extra=[taken.get(s, 0) for s in pdf["size"].tolist()])

    same_source = by_size["source"].eqNullSafe(plan["source"])
    extra = (
        by_size.join(F.broadcast(plan), same_source).select(by_size["source"], "size", "n", "budget")
        .groupBy("source").applyInPandas(choose, "source string, size long, extra long")
    )
    # Documents of one size are drawn by rank. Ranks are counted within lots, so no size is one task's work.
    before = F.sum("n").over(Window.partitionBy("source", "size").orderBy("lot").rowsBetween(Window.unboundedPreceding, -1))
    offsets = lots.withColumn("before", F.coalesce(before, F.lit(0))).alias("o").join(
        extra.alias("e"), F.col("o.source").eqNullSafe(F.col("e.source")) & (F.col("o.size") == F.col("e.size"))
    ).select("o.source", "o.size", "o.lot", (F.col("extra") - F.col("before")).alias("left_to_take"))
    rank = F.row_number().over(Window.partitionBy("source", "size", "lot").orderBy("draw", "doc_id"))
    ranked = sized.withColumn("rank", rank).alias("d")
    drawn = ranked.join(
        offsets.alias("o"),
        F.col("d.source").eqNullSafe(F.col("o.source")) & (F.col("d.size") == F.col("o.size")) & (F.col("d.lot") == F.col("o.lot")),
        "left",
    ).select("d.*", F.coalesce(F.col("rank") <= F.col("left_to_take"), F.lit(False)).cast("int").alias("once_more"))
    copies = F.col("rounds") + F.col("once_more")
    return drawn.alias("d").join(F.broadcast(plan).alias("p"), F.col("d.source").eqNullSafe(F.col("p.source"))).select(
        "doc_id", "size", "source_size", "target", (copies * F.col("size")).alias("taken"), copies.alias("copies")
    )


def apply_mix(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with all of their columns.

    Rows that repeat a doc_id are all taken as often as the most taken of them.
    """
    times = mix_sources(docs, **options).groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    packed = docs.select(docs["doc_id"].alias("id"), F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    taken = packed.join(times.withColumnRenamed("doc_id", "id"), "id")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).select("row.*")
