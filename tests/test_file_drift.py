"""Drift of survey files against a plain computation over made-up answers."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from remotewell.plans.file_drift import survey_file_drift

SURVEY = "respondent_id string, comments string, region string, age int, hours double"
INF, NAN = float("inf"), float("nan")


def distance(new: list, stored: list) -> float | None:
    if not new or not stored:
        return None
    a, b = Counter(new), Counter(stored)
    if isinstance(stored[0], str):
        return sum(abs(a[v] / len(new) - b[v] / len(stored)) for v in {*a, *b}) / 2
    return max(abs(sum(v <= x for v in new) / len(new) - sum(v <= x for v in stored) / len(stored)) for x in {*a, *b})


def test_distances_equal_a_plain_computation(spark):
    pick = random.Random(3)
    hours = [None, NAN, INF, -INF, 0.0, -0.0, *[pick.gauss(40, 9) for _ in range(300)]]

    def rows(n: int, oldest: int, regions: list) -> list[tuple]:
        return [("r", "text", pick.choice(regions), pick.choice([None, *range(18, oldest)]), pick.choice(hours)) for _ in range(n)]

    stored = rows(900, 70, ["Asia", "Europe", "", "None", None])
    files = {1: rows(80, 30, ["Asia", "Mars", ""]), 2: rows(300, 70, ["Europe", None]), 3: [("r", None, None, None, NAN)],
             4: [("r", "x", "Mars", 99, INF)] * 2}
    records = spark.createDataFrame([(f, *r) for f, own in files.items() for r in own], f"file_id long, {SURVEY}")
    found = survey_file_drift(records, spark.createDataFrame(stored, SURVEY)).collect()
    assert len(found) == 12
    for r in found:
        i = ["region", "age", "hours"].index(r.column) + 2
        new, old = ([x[i] for x in side if x[i] is not None and x[i] == x[i]] for side in (files[r.file_id], stored))
        assert r.answers == len(new)
        assert r.missing_share == pytest.approx(1 - len(new) / len(files[r.file_id]))
        assert r.stored_missing_share == pytest.approx(1 - len(old) / len(stored))
        assert r.distance == (None if distance(new, old) is None else pytest.approx(distance(new, old), abs=1e-12))


def test_without_stored_answers_or_files(spark):
    record = spark.createDataFrame([(1, "r", "x", "Asia", 30, 1.0)], f"file_id long, {SURVEY}")
    empty = spark.createDataFrame([], SURVEY)
    assert {(r.answers, r.stored_missing_share, r.distance) for r in survey_file_drift(record, empty).collect()} == {(1, None, None)}
    assert survey_file_drift(record.where("false"), empty).count() == 0
