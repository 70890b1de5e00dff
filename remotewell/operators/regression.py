"""Linear regression from sums that Spark adds up per group."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remotewell.functions import is_finite

#: Smallest eigenvalue of the inputs' correlation matrix at which they count as independent.
INDEPENDENT = 1e-10


def least_squares(df: DataFrame, outcome: Column, inputs: Mapping[str, Column], category: str) -> DataFrame:
    """Ordinary least squares of ``outcome`` on an intercept, numeric inputs and one text column.

    The text column gives a 0/1 variable per distinct value but the smallest, the
    baseline; their terms are named ``<category>=<value>``.  Only rows with all
    values present and finite count.  Returns ``term``, ``coefficient``,
    ``std_error`` (equal variance assumed) and ``rows``, the rows used.  Without a
    unique solution coefficients and errors are null; errors also are if there are as
    many terms as rows.

    Rows are reduced to means and centred products per text value.  What varies
    within the values decides the numeric coefficients, a system as small as the
    number of inputs; each value's own coefficient follows from its means.  So the
    text column may have any number of values.
    """
    names, k = list(inputs), len(inputs)
    x = [f"x{i}" for i in range(k)]
    rows = df.select(F.col(category).alias("value"), outcome.cast("double").alias("y"),
                     *[c.cast("double").alias(n) for n, c in zip(x, inputs.values())])
    rows = rows.where(F.col("value").isNotNull() & is_finite("y"))
    for name in x:
        rows = rows.where(is_finite(name))
    pairs = [(a, b) for i, a in enumerate([*x, "y"]) for b in [*x, "y"][i:]]
    groups = rows.groupBy("value").agg(
        F.count("*").alias("n"), *[F.avg(c).alias(f"mean_{c}") for c in (*x, "y")],
        *[(F.covar_pop(a, b) * F.count("*")).alias(f"{a}_{b}") for a, b in pairs])

    means = F.struct("n", *[f"mean_{c}" for c in (*x, "y")])
    totals = groups.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.count("*").alias("groups"),
                        F.min_by(means, "value").alias("base"), F.min("value").alias("baseline"),
                        F.array(*[F.sum(f"{a}_{b}") for a, b in pairs]).alias("products"))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            beta, inverse, variance = [], [], []
            for rows, count, products in zip(batch["rows"], batch["groups"], batch["products"]):
                solved = None
                if rows:
                    whole = np.zeros((k + 1, k + 1))
                    whole[np.triu_indices(k + 1)] = products
                    whole = whole + np.triu(whole, 1).T
                    solved = _solved(whole[:k, :k], whole[:k, k], whole[k, k], rows - count - k)
                beta.append(solved and solved[0])
                inverse.append(solved and solved[1])
                variance.append(solved and solved[2])
            yield pd.DataFrame({"rows": batch["rows"], "beta": beta, "inverse": inverse,
                                "variance": pd.Series(variance, dtype=float)})

    small = totals.select("rows", "groups", "products").mapInPandas(
        solve, "rows long, beta array<double>, inverse array<double>, variance double")
    # One row each, looked up as values: no join touches the groups.
    solution = small.select(F.struct("rows", "beta", "inverse", F.when(~F.isnan("variance"), F.col("variance"))
                                     .alias("variance"))).scalar()
    base = totals.select(F.struct("base", "baseline")).scalar()

    def error(own: Column, gap: list[Column]) -> Column:
        """From the rows behind a mean and its distance from the others in the inputs."""
        spread = sum((gap[i] * gap[j] * F.col("s.inverse")[i * k + j] for i in range(k) for j in range(k)), F.lit(0.0))
        return F.sqrt(F.col("s.variance") * (own + spread))

    def level(mean: str) -> Column:
        return F.col(f"{mean}mean_y") - sum((F.col(f"{mean}mean_{c}") * F.col("s.beta")[i] for i, c in enumerate(x)), F.lit(0.0))

    one = df.sparkSession.range(1).select(solution.alias("s"), base.alias("b"))
    fixed = [("intercept", level("b.base."), error(1 / F.col("b.base.n"), [F.col(f"b.base.mean_{c}") for c in x]))]
    fixed += [(name, F.col("s.beta")[i], F.sqrt(F.col("s.variance") * F.col("s.inverse")[i * k + i]))
              for i, name in enumerate(names)]
    first = one.select(F.inline(F.array(*[F.struct(F.lit(t).alias("term"), c.alias("coefficient"), e.alias("std_error"),
                                                   F.col("s.rows").alias("rows")) for t, c, e in fixed])))
    others = groups.select("*", solution.alias("s"), base.alias("b")).where(F.col("value") != F.col("b.baseline"))
    gaps = [F.col(f"mean_{c}") - F.col(f"b.base.mean_{c}") for c in x]
    others = others.select(F.concat(F.lit(f"{category}="), "value").alias("term"),
                           (level("") - level("b.base.")).alias("coefficient"),
                           error(1 / F.col("n") + 1 / F.col("b.base.n"), gaps).alias("std_error"),
                           F.col("s.rows").alias("rows"))
    return first.unionByName(others)


def _solved(products: np.ndarray, towards: np.ndarray, outcome: float, spare: int) -> tuple | None:
    """Coefficients, the inverse of ``products`` (flat) and the residual variance; None without a unique solution."""
    size = np.sqrt(np.diag(products))
    if not (size > 0).all():
        return None
    alike = products / np.outer(size, size)
    if np.linalg.eigvalsh(alike)[0] < INDEPENDENT:
        return None
    inverse = np.linalg.inv(alike) / np.outer(size, size)
    beta = inverse @ towards
    variance = max(0.0, outcome - beta @ towards) / spare if spare > 0 else float("nan")
    return beta.tolist(), inverse.ravel().tolist(), variance
