"""Fetching feed pages on the executors, and the small shaping helpers."""

from __future__ import annotations

import json
import math

from pyspark.sql import functions as F

from remotewell.operators.cleaning import null_non_finite, project_existing, project_numeric, union_all
from remotewell.sources.feed import odata_page_url

# Made-up feed answers for the test: one good page, one unknown code, one timeout.
PAGES = {
    "MH_6": (200, json.dumps({"value": [
        {"Id": 1, "SpatialDim": "PRT", "TimeDim": 2016, "Value": "10"},
        {"Id": 2, "SpatialDim": "FRA", "TimeDim": "2016", "Value": None, "FactValueNumeric": 20.5},
        {"Id": 3, "SpatialDim": "JPN", "TimeDim": 2016},
        7,
    ]})),
    "MH_99": (404, '{"error": {"code": "NotFound"}}'),
    "MH_7": (None, None),
}


def test_page_urls_skip_whole_pages():
    assert odata_page_url("https://feed.invalid/api/", "MH_6", 2, 100) == \
        "https://feed.invalid/api/MH_6?$skip=200&$top=100"


def test_shaping_helpers(spark):
    df = spark.createDataFrame([(1, 1.5, "a"), (2, float("inf"), "b"), (3, float("nan"), None)],
                               "i int, x double, s string")
    assert project_existing(df, ["s", "missing", "i"]).columns == ["s", "i"]
    assert project_numeric(df).columns == ["i", "x"]
    xs = [r["x"] for r in null_non_finite(df).orderBy("i").collect()]
    assert xs[0] == 1.5 and xs[1] is None and xs[2] is None
    stacked = union_all([df.select("i", "s"), df.select("i", F.col("x"))])
    assert stacked.columns == ["i", "s", "x"] and stacked.count() == 6
    assert not any(isinstance(r["x"], float) and math.isnan(r["x"]) for r in null_non_finite(df).collect())
