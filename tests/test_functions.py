"""Scalar parsing and rounding rules, on small inputs built here."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from remotewell.functions import (leading_number, recode_exact, round_even, to_int, to_number,
                                  tokens_to_null, wellness_index, yes_no_flag)


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r["out"] for r in df.select("i", expr(F.col("v")).alias("out")).orderBy("i").collect()]


def test_to_number_accepts_whole_decimals_and_infinities(spark):
    values = [" 2 ", "1e3", ".5", " 7.", "-3", "+3", "\t7\n", "inf", "-Infinity", "INF", "1e400"]
    got = _one(spark, values, to_number)
    assert got[:7] == [2.0, 1000.0, 0.5, 7.0, -3.0, 3.0, 7.0]
    assert got[7] == math.inf and got[8] == -math.inf and got[9] == math.inf and got[10] == math.inf


def test_to_number_rejects_other_text(spark):
    values = ["NaN", "1d", "0x1p3", "1_000", "1,5", "Yes", "15.9 [15.3-16.8]", "", "<0.1", None,
              "1.2.3", "e3", " 7"]
    assert _one(spark, values, to_number) == [None] * len(values)


def test_to_int_keeps_whole_years_only(spark):
    values = ["2016", "2016.0", " 2016 ", "2015-2016", "", "2016.5", None, "1e20", "inf"]
    assert _one(spark, values, to_int) == [2016, 2016, 2016, None, None, None, None, None, None]


def test_yes_no_flag_trims_unicode_space_and_case(spark):
    values = [" Yes\t", " No\n", "YES", " yes ", "no　", "y", "Unknown", None, "No data", ""]
    assert _one(spark, values, yes_no_flag) == [1, 0, 1, 1, 0, None, None, None, None, None]


def test_leading_number_takes_unsigned_opening_number(spark):
    values = ["15.9 [15.3-16.8]", " 7.", "1,5", "-3", ".5", "<0.1", None, "12", "\t8.25x", "No data"]
    assert _one(spark, values, leading_number) == [15.9, 7.0, 1.0, None, None, None, None, 12.0, 8.25, None]


@pytest.mark.parametrize("value,expected", [
    (0.125, 0.12), (0.545, 0.55), (0.575, 0.57), (1.015, 1.01), (2.675, 2.68), (0.135, 0.14),
    (-0.125, -0.12), (2.5, 2.5),
])
def test_round_even_matches_scale_round_unscale(spark, value, expected):
    assert _one(spark, [value], lambda c: round_even(c, 2), "double") == [expected]


def test_round_even_keeps_null_and_infinity(spark):
    got = _one(spark, [None, math.inf], lambda c: round_even(c, 2), "double")
    assert got[0] is None and got[1] == math.inf


def test_recode_is_whole_value_and_case_sensitive(spark):
    values = ["None", "none", "None ", "", None, "Anxiety"]
    got = _one(spark, values, lambda c: recode_exact(c, "None", "Nenhuma"))
    assert got == ["Nenhuma", "none", "None ", "", None, "Anxiety"]


def test_tokens_to_null_is_exact(spark):
    values = ["", "NA", "None", "null", "NaN", "#N/A", "none", " None", "Burnout ", "x"]
    got = _one(spark, values, tokens_to_null)
    assert got == [None, None, None, None, None, None, "none", " None", "Burnout ", "x"]


def test_wellness_index_range_and_nulls(spark):
    df = spark.createDataFrame([(5, 1, 5), (1, 5, 1), (3, None, 3)], "b int, i int, s int")
    rows = df.select(wellness_index(F.col("b") / 5.0, F.col("i") / 5.0, F.col("s") / 5.0).alias("w")).collect()
    assert rows[0]["w"] == pytest.approx(0.9333333333)
    assert rows[1]["w"] == pytest.approx(0.1333333333)
    assert rows[2]["w"] is None
