"""Invariants over the stored tables: lookups keep every row, the load gate
places every row on exactly one side, and reports do not depend on how the
input is split into partitions or how many shuffle partitions there are."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from remotewell.operators.joins import check_dimension
from remotewell.plans import indicators, profile, survey
from remotewell.sources import tables

FOLDERS = ("odd", "sf0.001")


def _inputs(spark, path):
    dim = check_dimension(tables.read_country_regions(spark, path), "country")
    return tables.read_survey(spark, path), tables.read_facts(spark, path), dim


def _enriched(s, f, d):
    means = indicators.region_indicator_means(f, d)
    return survey.enriched_survey(s, means, d, list(indicators.REPORT_CODES.values()))


@pytest.mark.parametrize("folder", FOLDERS)
def test_lookups_keep_every_row(spark, data_root, folder):
    s, f, d = _inputs(spark, f"{data_root}/{folder}")
    assert indicators.facts_with_region(f, d).count() == f.count()
    assert _enriched(s, f, d).count() == s.count()


REPORTS = {
    "regional_ratings": lambda s, f, d: survey.regional_ratings(s),
    "respondent_latest_answers": lambda s, f, d: survey.respondent_latest_answers(s),
    "stress_by_meetings": lambda s, f, d: survey.stress_by_meetings(s),
    "condition_share_by_region": lambda s, f, d: survey.condition_share_by_region(s),
    "wellness_summary": lambda s, f, d: survey.wellness_summary(s),
    "repeated_respondents": lambda s, f, d: survey.repeated_respondents(s),
    "industry_breakdown": lambda s, f, d: survey.industry_breakdown(s),
    "quality_profile": lambda s, f, d: profile.quality_profile(s),
    "region_coverage": lambda s, f, d: indicators.region_coverage(f, d),
    "staffing_trend_by_region": lambda s, f, d: indicators.staffing_trend_by_region(f, d),
    "legislation_change_years": lambda s, f, d: indicators.legislation_change_years(f),
    "indicator_country_coverage": lambda s, f, d: indicators.indicator_country_coverage(f),
    "workforce_by_country_year": lambda s, f, d: indicators.workforce_by_country_year(f),
}

# Means of floating values may differ in the last bits with the order of
# addition; near a rounding tie that can move a rounded mean by one unit.
UNIT = {"staffing_trend_by_region": 1e-2, "wellness_summary": 1e-2, "quality_profile": None}


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_result_does_not_depend_on_partitioning(spark, data_root, name):
    path = f"{data_root}/odd"
    s, f, d = _inputs(spark, path)
    first = REPORTS[name](s, f, d)
    cols, rows = first.columns, [tuple(r) for r in first.collect()]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        again = REPORTS[name](s.repartition(13), f.repartition(11), d)
        assert_same_rows(again, cols, rows, tol=1e-9, unit=UNIT.get(name))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_latest_answer_with_a_hot_respondent_matches_brute_force(spark):
    import datetime as dt
    import random
    rng = random.Random(7)
    days = [dt.datetime(2025, 1, d) for d in (1, 2, 3)]
    # Made-up answers: one respondent holds a third of the rows; few distinct times force ties
    # that the remaining columns (with nulls) must break.
    rows = []
    for i in range(3000):
        who = "HOT" if i % 3 == 0 else f"R{rng.randrange(400)}"
        rows.append((who, rng.choice(days), rng.choice(days), rng.choice([None, 1, 2, 3, 4, 5]),
                     rng.choice([None, "", "a", "b"])))
    schema = "respondent_id string, submitted_at timestamp, received_at timestamp, balance_rating int, comments string"
    s = spark.createDataFrame(rows, schema).repartition(6)

    def key(r):
        return (r[1], r[2], (r[3] is not None, r[3] or 0), (r[4] is not None, r[4] or ""))
    expected = {}
    for r in rows:
        best, n = expected.get(r[0], (None, 0))
        expected[r[0]] = (r if best is None or key(r) > key(best) else best, n + 1)
    got = {r["respondent_id"]: (tuple(r)[:5], r["submissions"])
           for r in survey.respondent_latest_answers(s).collect()}
    assert got == expected
    assert got["HOT"][1] == 1000
