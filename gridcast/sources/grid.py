"""Grid configuration: bounding boxes to grid points, and the provider requests planned for them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions.weeks import as_date, history_cutoff
from gridcast.schema import DEFAULT_FORECAST_DAYS, DEFAULT_PAST_DAYS, DEFAULT_STEP, REQUEST_COST


def _axis_indices(lo: Column, hi: Column, step: Column) -> Column:
    """Indices ``i >= 0`` with ``lo + i * step < hi``, as an array.

    The count comes from a division and is then checked with the exact
    predicate, so floating-point rounding cannot add or lose a point.
    """
    n = F.ceil((hi - lo) / step).cast("long")
    candidates = F.sequence(F.lit(0).cast("long"), n)
    return F.when((hi > lo) & (step > 0), F.filter(candidates, lambda i: lo + i * step < hi)).otherwise(
        F.array().cast("array<long>")
    )


def location_grid(boxes: DataFrame, default_step: float = DEFAULT_STEP) -> DataFrame:
    """One row per box and grid point: ``south + i*step`` by ``west + j*step``, half-open bounds.

    A box collapsed on both axes gives its one corner point; collapsed on one
    axis only, inverted, or with NULL bounds, it gives none. Points are
    computed as origin plus index times step, never by repeated addition.
    """
    step = F.coalesce(F.col("step"), F.lit(default_step))
    north, south, west, east = (F.col(c) for c in ("north", "south", "west", "east"))
    point_box = (north == south) & (east == west)
    lat_idx = F.when(point_box, F.array(F.lit(0).cast("long"))).otherwise(_axis_indices(south, north, step))
    lon_idx = F.when(point_box, F.array(F.lit(0).cast("long"))).otherwise(_axis_indices(west, east, step))
    rows = boxes.where(north.isNotNull() & south.isNotNull() & west.isNotNull() & east.isNotNull())
    with_i = rows.select("*", step.alias("_step"), F.explode(lat_idx).alias("i"), lon_idx.alias("_js"))
    with_j = with_i.select("*", F.explode("_js").alias("j"))
    return with_j.select(
        "box_id",
        F.col("i").cast("int").alias("i"),
        F.col("j").cast("int").alias("j"),
        (F.col("south") + F.col("i") * F.col("_step")).alias("latitude"),
        (F.col("west") + F.col("j") * F.col("_step")).alias("longitude"),
    )


def _with_points(boxes: DataFrame, default_step: float) -> DataFrame:
    points = location_grid(boxes, default_step)
    return points.join(boxes.drop("step"), ["box_id"], "inner")


def history_requests(boxes: DataFrame, as_of, default_step: float = DEFAULT_STEP) -> DataFrame:
    """One archive request per box, grid point and calendar year, clipped to the history window.

    The window runs from the box's ``history_start`` to ``as_of - 2``; boxes
    without a start, or starting after the end, plan nothing.
    """
    end = history_cutoff(as_date(as_of))
    planned = _with_points(boxes, default_step).where(
        F.col("history_start").isNotNull() & (F.col("history_start") <= end)
    )
    years = planned.select(
        "*", F.explode(F.sequence(F.year("history_start"), F.year(end))).alias("_y")
    )
    return years.select(
        "box_id",
        "latitude",
        "longitude",
        F.greatest(F.col("history_start"), F.make_date("_y", F.lit(1), F.lit(1))).alias("start_date"),
        F.least(end, F.make_date("_y", F.lit(12), F.lit(31))).alias("end_date"),
        F.lit("archive").alias("kind"),
    )


def forecast_requests(boxes: DataFrame, as_of, default_step: float = DEFAULT_STEP) -> DataFrame:
    """One forecast request per box and grid point for ``[as_of - past_days, as_of + days - 1]``.

    ``past_days`` defaults to 1 and must be 1 to 5; ``days`` defaults to 16 and
    must be positive; other boxes plan nothing.
    """
    day = as_date(as_of)
    past = F.coalesce(F.col("forecast_past_days"), F.lit(DEFAULT_PAST_DAYS))
    days = F.coalesce(F.col("forecast_days"), F.lit(DEFAULT_FORECAST_DAYS))
    planned = _with_points(boxes, default_step).where(past.between(1, 5) & (days > 0))
    return planned.select(
        "box_id",
        "latitude",
        "longitude",
        F.date_sub(day, past).alias("start_date"),
        F.date_add(day, days - 1).alias("end_date"),
        F.lit("forecast").alias("kind"),
    )


def unit_price(kind: Column) -> Column:
    """Quota units of one provider call of ``kind``; unknown kinds cost nothing."""
    price = F.lit(0.0)
    for k, v in reversed(list(REQUEST_COST.items())):
        price = F.when(kind == k, F.lit(v)).otherwise(price)
    return price


def request_cost(requests: DataFrame) -> DataFrame:
    """Planned requests and their quota cost per kind."""
    return requests.groupBy("kind").agg(
        F.count(F.lit(1)).alias("n_requests"),
    ).select("kind", "n_requests", (F.col("n_requests") * unit_price(F.col("kind"))).alias("cost_units"))
