"""Exact and approximate quantiles without gathering a column in one task.

Spark's exact ``percentile`` aggregate keeps every value of a group in memory,
and a global quantile is one group. ``exact_quantiles`` instead brackets each
wanted rank with ``percentile_approx`` (a mergeable sketch), counts the values
below the bracket, and collects only the values inside it, grouped by value,
narrowing again while a bracket holds more than ``max_bracket_rows`` values.
The driver sees a bounded number of rows whatever the input size.

Quantiles interpolate linearly between closest ranks: for sorted values
x0..x(n-1), quantile p sits at position p(n-1).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BRACKET_ROWS = 20_000
SKETCH_ACCURACY = 10_000


def _bounds(values: DataFrame, lo, hi) -> DataFrame:
    out = values
    if lo is not None:
        out = out.filter(F.col("v") >= lo)
    if hi is not None:
        out = out.filter(F.col("v") <= hi)
    return out


def order_statistics(values: DataFrame, ranks: list[int], n: int,
                     max_bracket_rows: int = MAX_BRACKET_ROWS) -> dict[int, float]:
    """Exact values at 0-based ``ranks`` of the non-NULL column ``v`` (``n`` values)."""
    wanted = sorted(set(ranks))
    found: dict[int, float] = {}
    # Each target: (rank, lo, hi, below) with lo..hi an inclusive value bracket
    # and ``below`` the number of values under lo.
    pending = [(r, None, None, 0, n) for r in wanted]
    while pending:
        small = [t for t in pending if t[4] <= max_bracket_rows]
        large = [t for t in pending if t[4] > max_bracket_rows]
        if small:
            cond = None
            for _, lo, hi, _, _ in small:
                c = F.lit(True)
                if lo is not None:
                    c = c & (F.col("v") >= lo)
                if hi is not None:
                    c = c & (F.col("v") <= hi)
                cond = c if cond is None else cond | c
            grouped = sorted((r["v"], r["c"]) for r in
                             values.filter(cond).groupBy("v").agg(F.count(F.lit(1)).alias("c")).collect())
            for r, lo, hi, below, _ in small:
                pos = below
                for v, c in grouped:
                    if (lo is not None and v < lo) or (hi is not None and v > hi):
                        continue
                    if pos + c > r:
                        found[r] = v
                        break
                    pos += c
        next_round = []
        for r, lo, hi, below, m in large:
            sub = _bounds(values, lo, hi)
            eps = 1.0 / SKETCH_ACCURACY
            p = (r - below) / m
            p_lo, p_hi = max(0.0, p - 2 * eps), min(1.0, p + 2 * eps)
            qs = sub.agg(F.percentile_approx("v", [p_lo, p_hi], SKETCH_ACCURACY)).first()[0]
            new_lo, new_hi = qs[0], qs[1]
            stats = values.agg(F.count(F.when(F.col("v") < new_lo, 1)).alias("below"),
                               F.count(F.when(F.col("v") == new_lo, 1)).alias("lowest"),
                               F.count(F.when(F.col("v") == new_hi, 1)).alias("highest"),
                               F.count(F.when(F.col("v").between(new_lo, new_hi), 1)).alias("inside")).first()
            # Often repeated values lie at the ends: settle them, and go on strictly between.
            above_lo, under_hi = stats["below"] + stats["lowest"], stats["below"] + stats["inside"] - stats["highest"]
            if stats["below"] <= r < above_lo:
                found[r] = new_lo
            elif under_hi <= r < stats["below"] + stats["inside"]:
                found[r] = new_hi
            else:
                next_round.append((r, math.nextafter(new_lo, math.inf), math.nextafter(new_hi, -math.inf), above_lo,
                                   under_hi - above_lo))
        pending = next_round
    return found


def exact_quantiles(values: DataFrame, probs: list[float], n: int | None = None) -> tuple[int, dict[float, float]]:
    """(n, {p: quantile}) of the non-NULL column ``v``, by linear interpolation."""
    vals = values.select("v").filter(F.col("v").isNotNull())
    if n is None:
        n = vals.count()
    if n == 0:
        return 0, {p: None for p in probs}
    ranks = []
    for p in probs:
        pos = p * (n - 1)
        ranks += [math.floor(pos), math.ceil(pos)]
    stats = order_statistics(vals, ranks, n)
    out = {}
    for p in probs:
        pos = p * (n - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        a, b = stats[lo], stats[hi]
        d = pos - lo
        # a(1 - d) + bd with a single rounding of the first product.
        out[p] = math.fma(a, 1 - d, b * d)
    return n, out


def approx_quantiles(values: DataFrame, probs: list[float], accuracy: int = SKETCH_ACCURACY) -> tuple[int, dict]:
    """(exact n, {p: value}) with each value an input value whose rank is
    within n / accuracy of p(n-1)."""
    vals = values.select("v").filter(F.col("v").isNotNull())
    row = vals.agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("v", probs, accuracy).alias("q")).first()
    return row["n"], dict(zip(probs, row["q"] or [None] * len(probs)))


BOX_COLUMNS = ["n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers"]


def box_stats(values: DataFrame, approximate: bool = False) -> DataFrame:
    """One row: n, quartiles, IQR, whiskers (furthest values within 1.5 IQR of
    the quartiles) and the number of values beyond the whiskers.

    Quartiles come from :func:`exact_quantiles` (or the sketch); whiskers and
    the outlier count are one more aggregate pass over the values.
    """
    probs = [0.25, 0.5, 0.75]
    n, q = approx_quantiles(values, probs) if approximate else exact_quantiles(values, probs)
    vals = values.select("v").filter(F.col("v").isNotNull())
    if n == 0:
        return vals.agg(F.count(F.lit(1)).alias("n")).select(
            "n", *[F.lit(None).cast("double").alias(c) for c in BOX_COLUMNS[1:7]], F.lit(0).cast("long").alias("outliers"))
    q1, med, q3 = q[0.25], q[0.5], q[0.75]
    iqr = q3 - q1
    lo, hi = q1 - 1.5 * iqr, q3 + 1.5 * iqr
    v = F.col("v")
    return vals.agg(
        F.count(F.lit(1)).alias("n"),
        F.lit(q1).alias("q1"), F.lit(med).alias("median"), F.lit(q3).alias("q3"), F.lit(iqr).alias("iqr"),
        F.min(F.when(v >= lo, v)).alias("lower_whisker"), F.max(F.when(v <= hi, v)).alias("upper_whisker"),
        F.count(F.when((v < lo) | (v > hi), 1)).alias("outliers"))


def outside_whiskers(df: DataFrame, value_col: str, approximate: bool = False) -> DataFrame:
    """Rows whose value lies beyond the box-plot whiskers, with side low/high."""
    probs = [0.25, 0.75]
    vals = df.select(F.col(value_col).alias("v"))
    n, q = approx_quantiles(vals, probs) if approximate else exact_quantiles(vals, probs)
    if n == 0:
        return df.filter(F.lit(False)).withColumn("side", F.lit(None).cast("string"))
    iqr = q[0.75] - q[0.25]
    lo, hi = q[0.25] - 1.5 * iqr, q[0.75] + 1.5 * iqr
    c = F.col(value_col)
    return (df.filter((c < lo) | (c > hi))
            .withColumn("side", F.when(c < lo, "low").otherwise("high")))
