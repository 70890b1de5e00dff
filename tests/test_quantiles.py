"""Distributed exact quantiles against numpy on awkward inputs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from remotewell.operators.aggregates import exact_quantiles

PROBS = (0.25, 0.5, 0.75)


def _numpy(values, p):
    arr = np.sort(np.array(values, dtype=float))
    pos = p * (len(arr) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    frac = pos - lo
    if frac == 0:
        return float(arr[lo])
    with np.errstate(invalid="ignore"):
        v = arr[lo] + (arr[hi] - arr[lo]) * frac
    return None if math.isnan(v) else float(v)


def test_exact_quantiles_match_brute_force(spark):
    rng = np.random.default_rng(11)
    columns = {
        "normal": rng.normal(size=4000).round(3).tolist(),
        # One value holds a third of the rows.
        "hot": [7.0] * 2000 + rng.integers(0, 50, size=4000).astype(float).tolist(),
        "single": [5.0],
        "pair": [1.0, 2.0],
        "small": [1.0, 3.0, 4.0],
        "with_inf": [float("-inf")] + list(map(float, range(20))) + [float("inf")],
        "ties": [2.0] * 10,
    }
    rows = [(name, x) for name, vals in columns.items() for x in vals]
    df = spark.createDataFrame(rows, "column string, x double")
    got = {(r["column"], r["p"]): r["value"] for r in exact_quantiles(df, PROBS, buckets=16).collect()}
    for name, vals in columns.items():
        for p in PROBS:
            want = _numpy(vals, p)
            have = got[(name, p)]
            if want is None:
                assert have is None, (name, p)
            else:
                assert have == pytest.approx(want, abs=1e-9), (name, p)


def test_empty_input_gives_no_rows(spark):
    df = spark.createDataFrame([], "column string, x double")
    assert exact_quantiles(df).count() == 0
