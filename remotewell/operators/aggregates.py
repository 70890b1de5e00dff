"""Grouped statistics: shares, rounded means, correlations, descriptive summaries.

All of these are algebraic or have a partial form, so Spark combines them
map-side before the shuffle and a hot group key (one region holding a third
of the rows) costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remotewell.functions import non_nan, round_even

QUARTILES = (0.25, 0.5, 0.75)


def share_pct(count: Column, total: Column) -> Column:
    """Percentage to one decimal, half to even: rint(1000 * count / total) / 10."""
    return F.rint(F.lit(1000.0) * count / total) / F.lit(10.0)


def value_share(df: DataFrame, col: str, name: str = "pct") -> DataFrame:
    """Percentage of the non-null rows taken by each distinct value of ``col``.

    The total is a scalar subquery over the grouped counts, so no join and no
    single-partition window touches the fact rows.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.select(F.sum("_n")).scalar()
    return counts.select(col, share_pct(F.col("_n"), total).alias(name))


def value_share_within(df: DataFrame, group: str, col: str, name: str = "pct") -> DataFrame:
    """Percentage of each ``col`` value within each ``group``; null keys dropped.

    The window runs over the grouped counts (one row per pair), never over facts.
    """
    counts = (df.where(F.col(group).isNotNull() & F.col(col).isNotNull())
              .groupBy(group, col).agg(F.count(F.lit(1)).alias("_n")))
    total = F.sum("_n").over(Window.partitionBy(group))
    return counts.select(group, col, share_pct(F.col("_n"), total).alias(name))


def group_means(df: DataFrame, keys: Sequence[str], measures: dict[str, Column],
                digits: int | None = None) -> DataFrame:
    """Mean of each measure per group, null group keys dropped, optionally rounded."""
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    aggs = []
    for name, expr in measures.items():
        mean = F.avg(expr)
        aggs.append((round_even(mean, digits) if digits is not None else mean).alias(name))
    return df.where(present).groupBy(*keys).agg(*aggs)


def conditional_means(key: str, cases: dict[str, str], value: str = "value_num",
                      case_col: str = "code") -> list[Column]:
    """One mean per case, for a long-to-wide pivot done in a single aggregation."""
    return [F.avg(F.when(F.col(case_col) == F.lit(case), F.col(value))).alias(name)
            for case, name in cases.items()]


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both are non-null; null when undefined.

    ``corr`` raises on a constant column under ANSI mode; this form gives null.
    """
    sxy = F.regr_sxy(y, x)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    return F.try_divide(sxy, F.sqrt(sxx * syy))


def correlation_matrix(df: DataFrame, variables: dict[str, Column], digits: int = 2) -> DataFrame:
    """Square matrix of pairwise-complete Pearson correlations, one row per variable.

    All pairs are computed in one aggregation pass over the data.
    """
    names = list(variables)
    aggs = []
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            if j < i:
                continue
            aggs.append(pearson(variables[a], variables[b]).alias(f"{a}__{b}"))
    one = df.agg(*aggs)

    def cell(a: str, b: str) -> Column:
        i, j = names.index(a), names.index(b)
        name = f"{a}__{b}" if i <= j else f"{b}__{a}"
        return round_even(non_nan(F.col(name)), digits)

    rows = [F.struct(F.lit(a).alias("variable"), *[cell(a, b).alias(b) for b in names]) for a in names]
    return one.select(F.inline(F.array(*rows)))


def exact_quantiles(values: DataFrame, probs: tuple[float, ...] = QUARTILES,
                    buckets: int = 64) -> DataFrame:
    """Exact quantiles of many columns at once, with no column gathered into one task.

    ``values`` is a long table (``column``, ``x``) of non-missing doubles.
    Returns (``column``, ``p``, ``value``): the linear interpolation between
    the order statistics at positions floor and ceil of p * (n - 1).

    1. Distinct values are counted (a value repeated a billion times is one row).
    2. A quantile sketch gives each column ``buckets - 1`` boundaries; a value's
       bucket is the number of boundaries below it, so buckets are contiguous
       value ranges holding about 1/buckets of the rows each.
    3. The rows per bucket tell which buckets hold the target ranks.  The values
       of all others are left out before anything is sorted.
    4. A running count inside each bucket left, plus the rows of the column's
       earlier buckets, gives every distinct value its rank span.  The values whose
       span holds a target rank are kept.

    The per-column boundaries and per-bucket totals have at most
    ``buckets`` rows per column and are broadcast; everything else stays
    distributed.  Every step is a deterministic function of the data, so a
    recomputed task gives the same ranks.
    """
    fractions = [i / buckets for i in range(1, buckets)]
    bounds = values.groupBy("column").agg(F.percentile_approx("x", fractions, 10000).alias("bounds"))
    counts = values.groupBy("column", "x").agg(F.count(F.lit(1)).alias("n"))
    bucketed = counts.join(F.broadcast(bounds), "column").select(
        "column", "x", "n", F.size(F.filter("bounds", lambda b: b < F.col("x"))).alias("bucket"))
    per_bucket = bucketed.groupBy("column", "bucket").agg(F.sum("n").alias("t"))
    earlier = Window.partitionBy("column").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(
        "column", "bucket", F.coalesce(F.sum("t").over(earlier), F.lit(0)).alias("before"),
        "t", F.sum("t").over(Window.partitionBy("column")).alias("total"))
    targets = (per_bucket.select("column", "total").distinct()
               .select("column", F.explode(F.array(*[F.lit(p) for p in probs])).alias("p"), "total")
               .select("column", "p", (F.col("p") * (F.col("total") - 1)).alias("pos"))
               .select("column", "p", "pos", F.floor("pos").alias("k_lo"), F.ceil("pos").alias("k_hi")))

    def holds(k: str) -> Column:
        return (F.col(k) >= F.col("start")) & (F.col(k) < F.col("end"))

    sought = (per_bucket.withColumns({"start": F.col("before"), "end": F.col("before") + F.col("t")})
              .join(F.broadcast(targets), "column").where(holds("k_lo") | holds("k_hi"))
              .select("column", "bucket", "before").distinct())
    within = Window.partitionBy("column", "bucket").orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    spans = (bucketed.join(F.broadcast(sought), ["column", "bucket"])
             .withColumn("end", F.col("before") + F.sum("n").over(within))
             .select("column", "x", (F.col("end") - F.col("n")).alias("start"), "end"))
    hit = spans.join(F.broadcast(targets), "column").where(holds("k_lo") | holds("k_hi"))
    picked = hit.groupBy("column", "p", "pos", "k_lo").agg(
        F.max(F.when(holds("k_lo"), F.col("x"))).alias("lo"),
        F.max(F.when(holds("k_hi"), F.col("x"))).alias("hi"))
    frac = F.col("pos") - F.col("k_lo")
    value = F.when(frac == 0, F.col("lo")).otherwise(F.col("lo") + (F.col("hi") - F.col("lo")) * frac)
    return picked.select("column", "p", non_nan(value).alias("value"))


def quantile_columns(quantiles: DataFrame, names: dict[float, str]) -> DataFrame:
    """(column, p, value) to one row per column with a named column per p."""
    return quantiles.groupBy("column").agg(
        *[F.max(F.when(F.col("p") == F.lit(p), F.col("value"))).alias(name) for p, name in names.items()])
