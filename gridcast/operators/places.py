"""Places whose coordinates landed in two precisions, and heat waves at each place."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.operators.components import connected_components
from gridcast.schema import LOCATION


def unify_coordinates(observations: DataFrame) -> DataFrame:
    """Every row under its place's coordinates, so that a place is not split by single precision.

    Coordinate pairs that round to the same single-precision pair are one place. It goes by the exact pair
    that most rows carry, on a tie the one with the lowest latitude, then longitude.
    """
    pairs = observations.groupBy(*LOCATION).agg(F.count(F.lit(1)).alias("n"))
    rounded = [F.col(c).cast("float") for c in LOCATION]
    first = Window.partitionBy(*rounded).orderBy(F.desc("n"), *LOCATION)
    places = pairs.select(*LOCATION, *[F.first(c).over(first).alias(f"place_{c}") for c in LOCATION])
    placed = observations.join(places, list(LOCATION))
    return placed.select(*[F.col(f"place_{c}").alias(c) if c in LOCATION else F.col(c) for c in observations.columns])


def at_places(rows: DataFrame, observations: DataFrame) -> DataFrame:
    """``rows`` of another table under the coordinates of the places of ``observations``; rows elsewhere are left out."""
    rounded = [F.col(c).cast("float").alias(f"_{c}") for c in LOCATION]
    places = unify_coordinates(observations.select(*LOCATION)).distinct().select(*LOCATION, *rounded)
    placed = rows.withColumns({f"_{c}": F.col(c).cast("float") for c in LOCATION}).drop(*LOCATION).join(places, [f"_{c}" for c in LOCATION])
    return placed.select(*rows.columns)


def heat_waves(history: DataFrame, min_days: int = 3) -> DataFrame:
    """Runs of ``min_days`` or more consecutive days, each hotter than nine tenths of its month's days there.

    ``history`` has one row per date and location and is read twice, so it should be a written table. The
    values gathered for a threshold are one calendar month's at one location.
    """
    hottest = F.col("temperature_2m_max")
    days = history.select("date", *LOCATION, hottest, F.month("date").alias("month")).where(hottest.isNotNull())
    values = F.array_sort(F.collect_list(hottest))
    usual = days.groupBy(*LOCATION, "month").agg(values.alias("values")).select(
        *LOCATION, "month", F.expr("values[int((9 * size(values) + 9) div 10) - 1]").alias("threshold")
    )
    hot = days.join(usual, [*LOCATION, "month"]).where(hottest > F.col("threshold"))
    nth = F.row_number().over(Window.partitionBy(*LOCATION).orderBy("date"))
    runs = hot.withColumn("run", F.date_sub("date", nth)).groupBy(*LOCATION, "run").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("n_days"), F.max(hottest).alias("peak"),
    )
    return runs.where(F.col("n_days") >= min_days).drop("run")


def heat_wave_regions(waves: DataFrame, reach: float = 0.35) -> DataFrame:
    """Heat waves joined into regional events, each named by its first heat wave.

    Heat waves touch if they share a date and their latitudes and longitudes differ by at most ``reach``
    degrees; an event is all that touch, directly or through others. ``waves`` is the result of
    :func:`heat_waves` and is read several times, so it should be a written table.
    """
    first = ["start_date", *LOCATION]
    # A little wider than the reach, so that rounding never puts two touching places more than one cell apart.
    cells = [F.floor(F.col(c) / (reach * 1.001)).alias(f"_{c}") for c in LOCATION]
    around = F.array(*[F.lit(k) for k in (-1, 0, 1)])
    wave = F.struct(*first)
    # Of two heat waves with a date in common, one begins during the other.
    days = waves.select(wave.alias("a"), *cells, F.explode(F.sequence("start_date", "end_date")).alias("date"))
    starts = waves.select(wave.alias("b"), F.col("start_date").alias("date"), *cells)
    for c in LOCATION:
        starts = starts.withColumn("_step", F.explode(around)).withColumn(f"_{c}", F.col(f"_{c}") + F.col("_step")).drop("_step")
    near = [F.abs(F.col(f"a.{c}") - F.col(f"b.{c}")) <= reach for c in LOCATION]
    links = days.join(starts, ["date", *[f"_{c}" for c in LOCATION]]).where(near[0] & near[1]).select("a", "b")
    roots = connected_components(links)
    events = waves.withColumn("node", wave).join(roots, "node", "left").withColumn("event", F.coalesce("root", "node"))
    widest = (
        events.select("event", F.explode(F.sequence("start_date", "end_date")).alias("date")).groupBy("event", "date").count()
        .groupBy("event").agg(F.max("count").alias("max_locations"))
    )
    totals = events.groupBy("event").agg(
        F.max("end_date").alias("end_date"), F.count_distinct(*LOCATION).alias("n_locations"),
        F.sum("n_days").alias("n_location_days"), F.max("peak").alias("peak"),
    )
    return totals.join(widest, "event").select(
        "event.*", "end_date", (F.datediff("end_date", "event.start_date") + 1).alias("n_days"),
        "n_locations", "max_locations", "n_location_days", "peak",
    )
