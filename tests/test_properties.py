"""Differential checks of the parsing and rounding rules against plain Python."""

from __future__ import annotations

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from remotewell.functions import leading_number, round_even, to_number

NUMBER = re.compile(r"[ \t\n\r\f\x0b]*(?:[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
                    r"|[+-]?(?:[iI][nN][fF](?:[iI][nN][iI][tT][yY])?))[ \t\n\r\f\x0b]*")
LEADING = re.compile(r"[ \t\n\r\f\x0b]*([0-9]+(?:\.[0-9]*)?)")


def python_number(text):
    return float(text.strip(" \t\n\r\f\x0b")) if text is not None and NUMBER.fullmatch(text) else None


def python_leading(text):
    m = LEADING.match(text) if text is not None else None
    return float(m.group(1)) if m else None


texts = st.lists(st.one_of(st.none(), st.text(alphabet="0123456789.+-eE infINFatyx,_[] \t", max_size=12)),
                 min_size=50, max_size=200)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    return a == b or (math.isnan(a) and math.isnan(b))


@SETTINGS
@given(values=texts)
def test_number_parsing_matches_the_rule(spark, values):
    df = spark.createDataFrame(list(enumerate(values)), "i int, v string")
    rows = df.select("i", "v", to_number("v").alias("n"), leading_number("v").alias("l")).collect()
    for r in rows:
        assert _same(r["n"], python_number(r["v"])), r
        assert _same(r["l"], python_leading(r["v"])), r


@SETTINGS
@given(values=st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=50, max_size=200))
def test_rounding_is_half_even_on_the_scaled_value(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    for r in df.select("x", round_even(F.col("x"), 2).alias("r")).collect():
        assert r["r"] == round(r["x"] * 100.0) / 100.0, r
