"""Least squares against NumPy, and the reports built on them, on made-up answers."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from remotewell.operators.regression import least_squares
from remotewell.plans import answers

INPUTS = ("a", "b")


def _fit(df) -> dict:
    found = least_squares(df, F.col("y"), {n: F.col(n) for n in INPUTS}, "place")
    return {r.term: (r.coefficient, r.std_error, r.rows) for r in found.collect()}


def test_equals_numpy(spark):
    draw = np.random.default_rng(1)
    a, b, place = draw.normal(40, 9, 300), draw.integers(-3, 1000, 300), draw.choice(["Z", "a", "", "é"], 300)
    y = 0.3 * a - 0.01 * b + (place == "a") + draw.normal(0, 1, 300)
    rows = list(zip(y.tolist(), a.tolist(), b.tolist(), place.tolist()))
    odd = [(1.0, float("nan"), 1, "Z"), (None, 1.0, 1, "new"), (1.0, float("inf"), 1, "Z"), (1.0, 1.0, 1, None)]
    found = _fit(spark.createDataFrame(rows + odd, "y double, a double, b int, place string").repartition(5))
    design = np.column_stack([np.ones(300), a, b, *[place == p for p in ("Z", "a", "é")]]).astype(float)
    beta, rest, *_ = np.linalg.lstsq(design, y, rcond=None)
    error = np.sqrt(np.diag(np.linalg.inv(design.T @ design)) * rest[0] / (300 - 6))
    terms = ["intercept", "a", "b", "place=Z", "place=a", "place=é"]
    assert set(found) == set(terms)
    for term, coefficient, deviation in zip(terms, beta, error):
        assert found[term] == (pytest.approx(coefficient, rel=1e-8), pytest.approx(deviation, rel=1e-8), 300)


@pytest.mark.parametrize("rows", [
    [(1.0, 1.0, 2, "x"), (2.0, 2.0, 4, "x"), (4.0, 3.0, 6, "x"), (3.0, 4.0, 8, "y")],  # b is twice a
    [(1.0, 1.0, 5, "x"), (2.0, 2.0, 5, "x"), (4.0, 3.0, 6, "y"), (3.0, 4.0, 6, "y")],  # b follows from the place
    [(1.0, 1.0, 2, "x")]])
def test_dependent_columns_have_no_solution(spark, rows):
    found = _fit(spark.createDataFrame(rows, "y double, a double, b int, place string"))
    places = {r[3] for r in rows} - {"x"}
    assert found == {t: (None, None, len(rows)) for t in ("intercept", "a", "b", *(f"place={p}" for p in places))}


def test_as_many_terms_as_rows_have_no_error_and_no_rows_no_fit(spark):
    df = spark.createDataFrame([(1.0, 0.0, 0, "x"), (3.0, 1.0, 0, "x"), (4.0, 0.0, 1, "x")], "y double, a double, b int, place string")
    assert _fit(df) == {"intercept": (pytest.approx(1), None, 3), "a": (pytest.approx(2), None, 3), "b": (pytest.approx(3), None, 3)}
    assert _fit(df.limit(0)) == {t: (None, None, 0) for t in ("intercept", "a", "b")}


def test_staffing_correlation_counts_each_country_once(spark):
    rows = [("A", 0.2, 1.0, None), ("A", 0.4, 1.0, None), ("A", None, 1.0, 3.0), ("B", 0.5, 2.0, 3.0), ("C", 0.5, 2.0, None),
            ("D", None, 9.0, 9.0), (None, 0.9, 9.0, 9.0)]
    df = spark.createDataFrame([(*r, float("inf")) for r in rows],
                               "country string, wellness_index double, psychiatrists double, nurses double, psychologists double")
    found = {r.measure: (r.countries, r.correlation) for r in answers.wellness_staffing_correlation(df).collect()}
    assert found == {"psychiatrists": (3, 1.0), "nurses": (2, None), "psychologists": (0, None)}


def test_staffing_year_is_that_of_utc(spark):
    """An answer late on New Year's Eve in New York belongs to the next year."""
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        at = dt.datetime(2021, 1, 1, 2, tzinfo=dt.timezone.utc)
        survey = spark.createDataFrame([("p", at, 5, 5, 5)], "respondent_id string, submitted_at timestamp, balance_rating int, "
                                                             "isolation_rating int, support_rating int")
        postings = spark.createDataFrame([("p", dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc), "PRT")],
                                         "respondent_id string, since timestamp, country string")
        facts = spark.createDataFrame([("MH_6", "PRT", "2020", "1"), ("MH_6", "PRT", "2021", "9")],
                                      "code string, country string, year string, value string")
        assert answers.survey_with_country_staffing(survey, postings, facts).first().psychiatrists == 9.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
