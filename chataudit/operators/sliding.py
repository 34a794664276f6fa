"""Sliding-window measures evaluated on a regular schedule of ``as_of`` times.

A rule looks back over ``[as_of - window, as_of]`` (both ends included) at
every point of a grid. Recomputing each window separately would read each
row once per grid point it falls in (288 times for a day at a five-minute
step), so counts are computed as *change points* instead:

* a row is counted at the grid points ``[enter, exit)``, where ``enter`` is
  the first point at or after its time and ``exit`` the first point whose
  look-back no longer reaches it;
* +1 at ``enter`` and -1 at ``exit`` are summed per (key, point) first, which
  bounds the work per key by the number of grid points rather than by its
  rows, so a key holding a third of all rows still spreads over its points;
* a running sum per key gives the count on each interval between change
  points; only intervals reaching a threshold are expanded to grid points.

Distinct counts over short windows expand each distinct (key, value, point)
once instead (at most ``window / step + 1`` points per row).

Upper medians of per-hour counts over a long look-back (the volume and
dormancy baselines) use the same idea on a histogram: each (group, hour)
pair moves between count values only where its rows enter or leave the
look-back, so the histogram of counts is maintained with change points and
read at the points where a median is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chataudit.config import DAY_MS, HOUR_MS, Grid
from chataudit.functions.columns import ceil_to, floor_to


def enter_point(t: Column, grid: Grid) -> Column:
    """First grid point at or after ``t`` (never before the grid start)."""
    return F.greatest(ceil_to(t, grid.step, grid.start), F.lit(grid.start))


def exit_point(t: Column, window_ms: int, grid: Grid) -> Column:
    """First grid point whose look-back ``[p - window, p]`` no longer contains ``t``."""
    return F.least(floor_to(t + F.lit(window_ms), grid.step, grid.start) + F.lit(grid.step),
                   F.lit(grid.last + grid.step))


def interval_counts(rows: DataFrame, keys: "list[str]", enter: Column, exit_: Column,
                    weight: "Column | None" = None) -> DataFrame:
    """Per key, the count of rows present on each interval ``[p, q)`` of grid points.

    A row is present at points ``enter <= p < exit`` and counts ``weight``
    (default 1). Returns (keys, p, q, n) for intervals with n > 0.
    """
    w = (weight if weight is not None else F.lit(1)).cast("long")
    pts = rows.select(*keys, enter.alias("_e"), exit_.alias("_x"), w.alias("_w")) \
        .where(F.col("_e") < F.col("_x"))
    deltas = pts.select(*keys, F.explode(F.array(
        F.struct(F.col("_e").alias("p"), F.col("_w").alias("d")),
        F.struct(F.col("_x").alias("p"), (-F.col("_w")).alias("d")))).alias("c")) \
        .select(*keys, "c.p", "c.d")
    per_point = deltas.groupBy(*keys, "p").agg(F.sum("d").alias("d")).where(F.col("d") != 0)
    w = Window.partitionBy(*keys).orderBy("p")
    running = per_point.select(
        *keys, "p", F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("n"),
        F.lead("p").over(w).alias("q"))
    return running.where((F.col("n") > 0) & F.col("q").isNotNull())


def window_counts(rows: DataFrame, keys: "list[str]", t: Column, window_ms: int, grid: Grid) -> DataFrame:
    """Interval counts of rows in the inclusive look-back ``[p - window, p]``."""
    return interval_counts(rows, keys, enter_point(t, grid), exit_point(t, window_ms, grid))


def expand_points(intervals: DataFrame, grid: Grid, min_count: int = 1) -> DataFrame:
    """Grid points of intervals whose count reaches ``min_count``, as column ``as_of``."""
    hot = intervals.where(F.col("n") >= F.lit(min_count))
    return hot.withColumn("as_of", F.explode(F.sequence(
        F.col("p"), F.col("q") - F.lit(grid.step), F.lit(grid.step)))).drop("p", "q")


def window_distinct_counts(rows: DataFrame, keys: "list[str]", value: str, t: Column,
                           window_ms: int, grid: Grid, min_count: int = 1) -> DataFrame:
    """(keys, as_of, n): distinct ``value`` count in the look-back, where n >= min_count."""
    pts = rows.select(*keys, value, enter_point(t, grid).alias("_e"),
                      exit_point(t, window_ms, grid).alias("_x")) \
        .where(F.col("_e") < F.col("_x")).distinct()
    expanded = pts.select(*keys, value, F.explode(F.sequence(
        F.col("_e"), F.col("_x") - F.lit(grid.step), F.lit(grid.step))).alias("as_of")).distinct()
    counted = expanded.groupBy(*keys, "as_of").agg(F.count(F.lit(1)).alias("n"))
    return counted.where(F.col("n") >= F.lit(min_count))


def hourly_count_histogram(rows: DataFrame, groups: "list[str]", t: Column, lookback_ms: int,
                           grid: Grid, per: "list[str] | None" = None) -> DataFrame:
    """Histogram of per-(group, UTC hour) row counts within ``[p - lookback, p]``.

    With ``per``, rows are counted per (group, per, hour) and these counts
    form one histogram for the group.

    Returns (groups, c, p, q, n): on grid points ``p <= as_of < q`` exactly
    ``n`` hours of the group hold ``c`` rows in the look-back (n > 0).
    """
    hour = floor_to(t, HOUR_MS)
    counted = [*groups, *(per or [])]
    base = rows.select(*counted, hour.alias("_h"), t.alias("_t"))
    pair_counts = interval_counts(base, counted + ["_h"], enter_point(F.col("_t"), grid),
                                  exit_point(F.col("_t"), lookback_ms, grid))
    # On [p, q) the hour holds n rows: one more hour with count n from p, one fewer from q.
    moves = pair_counts.select(*groups, F.explode(F.array(
        F.struct(F.col("n").alias("c"), F.col("p").alias("p"), F.lit(1).alias("d")),
        F.struct(F.col("n").alias("c"), F.col("q").alias("p"), F.lit(-1).alias("d")))).alias("m")) \
        .select(*groups, "m.c", "m.p", "m.d")
    per_point = moves.groupBy(*groups, "c", "p").agg(F.sum("d").alias("d")).where(F.col("d") != 0)
    w2 = Window.partitionBy(*groups, "c").orderBy("p")
    hist = per_point.select(
        *groups, "c", "p", F.sum("d").over(w2.rowsBetween(Window.unboundedPreceding, 0)).alias("n"),
        F.lead("p").over(w2).alias("q"))
    return hist.where((F.col("n") > 0) & F.col("q").isNotNull())


def upper_median_from_histogram(hist_points: DataFrame, keys: "list[str]") -> DataFrame:
    """Upper median (element floor(N/2)+1 ascending) per key from rows (keys, c, n)."""
    w = Window.partitionBy(*keys).orderBy("c")
    cum = hist_points.select(
        *keys, "c",
        F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_cum"),
        F.sum("n").over(Window.partitionBy(*keys)).alias("_total"))
    hit = cum.where(F.col("_cum") >= F.floor(F.col("_total") / 2) + 1)
    return hit.groupBy(*keys).agg(F.min("c").alias("median"), F.first("_total").alias("hours"))


def histogram_at(hist: DataFrame, groups: "list[str]", points: DataFrame) -> DataFrame:
    """Histogram rows (groups, as_of, c, n) at the requested (groups, as_of) points.

    A range join made an equi-join on (groups, day): each histogram interval
    is listed under every day it spans.
    """
    spans = hist.withColumn("_day", F.explode(F.sequence(
        F.floor(F.col("p") / DAY_MS), F.floor((F.col("q") - 1) / DAY_MS))))
    pts = points.select(*groups, "as_of", F.floor(F.col("as_of") / DAY_MS).alias("_day"))
    joined = pts.join(spans, on=groups + ["_day"]).where(
        (F.col("p") <= F.col("as_of")) & (F.col("as_of") < F.col("q")))
    return joined.select(*groups, "as_of", "c", "n")
