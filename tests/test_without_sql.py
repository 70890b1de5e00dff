"""Reports whose result is not one fixed table: checked against brute force on the stored tables."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from remotewell import jobs
from remotewell.operators.profiling import numeric_columns
from remotewell.sources import tables

FOLDERS = ("sf0.001", "odd")


def _key(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


@pytest.mark.parametrize("folder", FOLDERS)
def test_sample_is_twenty_input_rows(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    sample = jobs.survey_sample(spark, path)
    raw = tables.read_survey(spark, path)
    assert sample.columns == raw.columns
    got = Counter(_key(r) for r in sample.collect())
    assert sum(got.values()) == min(20, raw.count())
    have = Counter(_key(r) for r in raw.collect())
    assert all(have[k] >= n for k, n in got.items())


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_within_five_percent_and_exact_when_small(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    approx = {r["column"]: r["distinct_approx"] for r in jobs.survey_distinct_counts_approx(spark, path).collect()}
    exact = {r["column"]: r["distinct"] for r in jobs.survey_distinct_counts(spark, path).collect()}
    assert approx.keys() == exact.keys()
    for col, n in exact.items():
        if n <= 100:
            assert approx[col] == n, col
        else:
            assert abs(approx[col] - n) <= 0.05 * n, (col, approx[col], n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_quartiles_within_rank_error(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    raw = tables.read_survey(spark, path)
    got = {r["column"]: r for r in jobs.survey_quartiles_approx(spark, path).collect()}
    assert set(got) == set(numeric_columns(raw))
    pdf = raw.select(*numeric_columns(raw)).toPandas()
    for col in got:
        values = sorted(v for v in pdf[col].tolist() if v is not None and not (isinstance(v, float) and math.isnan(v)))
        n = len(values)
        for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            q = got[col][name]
            if n == 0:
                assert q is None
                continue
            assert q in values
            below = sum(1 for v in values if v < q)
            at_or_below = sum(1 for v in values if v <= q)
            assert below <= p * n + 0.01 * n and at_or_below >= p * n - 0.01 * n, (col, name)
