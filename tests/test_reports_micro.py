"""Reports on a handful of hand-written rows whose results are worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from remotewell.operators.joins import DimensionError, check_dimension
from remotewell.plans import indicators, profile, survey

SURVEY_ROWS = [
    ("Europe", "IT", "Anxiety", "Weekly", 4, 2, 5),
    ("Europe", "IT", "Anxiety", "Weekly", 4, 2, 5),
    ("Europe", "IT", "None", "None", 2, 3, 1),
    ("Asia", "Finance", "Burnout", "Daily", 1, 5, 1),
    ("Oceania", "Retail", "None", "Daily", 5, 1, 5),
    ("", "IT", "Burnout", "None", 3, 3, 3),
]
SURVEY_SCHEMA = ("region string, industry string, mental_condition string, physical_activity string, "
                 "balance_rating int, isolation_rating int, support_rating int")

FACT_ROWS = [
    ("MH_6", "PRT", "2016", None, "10"), ("MH_6", "FRA", "2016", None, "20.5"),
    ("MH_6", "JPN", "2016", None, "12"), ("MH_6", "GLOBAL", "2016", None, "1"),
    ("MH_7", "PRT", "2016", None, "30"), ("MH_7", "JPN", "2016", None, "No data"),
    ("MH_9", "PRT", "2016", None, "4"),
    ("MH_3", "PRT", "2016", None, "Yes"), ("MH_3", "PRT", "2016", None, "No"),
    ("MH_3", "JPN", "2016", None, " no "), ("MH_3", "FRA", "2016", None, "Unknown"),
    ("WHOSIS_000015", "PRT", "2019", "FMLE", "15.9 [15.3-16.8]"),
    ("WHOSIS_000015", "PRT", "2019", "MLE", "14"),
    ("WHOSIS_000015", "GLOBAL", "2019", "BTSX", "13.5 [13.0-14.0]"),
    ("WHOSIS_000015", "JPN", None, "BTSX", "20.1 [19.0-21.0]"),
]


@pytest.fixture()
def micro(spark):
    s = spark.createDataFrame(SURVEY_ROWS, SURVEY_SCHEMA)
    f = spark.createDataFrame(FACT_ROWS, "code string, country string, year string, sex string, value string")
    d = check_dimension(spark.createDataFrame([("PRT", "Europe"), ("FRA", "Europe"), ("JPN", "Asia")],
                                              "country string, region string"), "country")
    return s, f, d


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_condition_share(micro):
    s, _, _ = micro
    got = _rows(survey.condition_share(s), "mental_condition", "pct")
    assert got == [("Anxiety", 33.3), ("Burnout", 33.3), ("Nenhuma", 33.3)]


def test_indicator_by_region_sex_uses_strict_numbers(micro):
    _, f, d = micro
    got = _rows(indicators.indicator_by_region_sex(f, d), "region", "sex", "code", "value")
    assert got == [("Asia", "BTSX", "WHOSIS_000015", None), ("Europe", "FMLE", "WHOSIS_000015", None),
                   ("Europe", "MLE", "WHOSIS_000015", 14.0)]


def test_indicator_by_region_wide(micro):
    _, f, d = micro
    rows = {r["region"]: r.asDict() for r in indicators.region_indicator_means(f, d).collect()}
    assert rows["Europe"]["mh_6_avg"] == 15.25 and rows["Europe"]["mh_7_avg"] == 30.0
    assert rows["Europe"]["mh_9_avg"] == 4.0 and rows["Europe"]["life_expectancy_60_avg"] == 14.0
    assert rows["Europe"]["mh_3_avg"] is None and rows["Europe"]["mh_1_avg"] is None
    assert rows["Asia"]["mh_6_avg"] == 12.0 and rows["Asia"]["mh_7_avg"] is None


def test_regional_overview(micro):
    s, f, d = micro
    got = _rows(survey.regional_overview(s, indicators.staffing_means(f, d), d),
                "region", "balance_norm", "isolation_norm", "support_norm", "wellness_index",
                "psychologists", "psychiatrists", "nurses")
    assert got == [
        ("", 0.6, 0.6, 0.6, 0.53, None, None, None),
        ("Asia", 0.2, 1.0, 0.2, 0.13, None, 12.0, None),
        ("Europe", 0.67, 0.47, 0.73, 0.64, 4.0, 15.25, 30.0),
        ("Oceania", 1.0, 0.2, 1.0, 0.93, None, None, None),
    ]


def test_industry_breakdown_drops_none_answers(micro):
    s, _, _ = micro
    got = _rows(survey.industry_breakdown(s), "industry", "region", "mental_condition",
                "avg_support", "avg_balance", "avg_isolation")
    assert got == [("Finance", "Asia", "Burnout", 1.0, 1.0, 5.0),
                   ("IT", "Desconhecida", "Burnout", 3.0, 3.0, 3.0),
                   ("IT", "Europe", "Anxiety", 5.0, 4.0, 2.0)]


def test_legislation(micro):
    _, f, _ = micro
    assert _rows(indicators.legislation_by_country_year(f), "country", "year", "has_legislation") == [
        ("JPN", 2016, 0), ("PRT", 2016, 1)]


def test_life_expectancy_at_60(micro):
    _, f, d = micro
    got = _rows(indicators.life_expectancy_at_60(f, d), "country", "year", "life_expectancy_60", "region")
    assert got == [("GLOBAL", 2019, 13.5, "Desconhecida"), ("PRT", 2019, 14.0, "Europe"),
                   ("PRT", 2019, 15.9, "Europe")]


def test_unmapped_countries(micro):
    _, f, d = micro
    assert _rows(indicators.unmapped_countries(f, d), "country", "rows") == [("GLOBAL", 2)]


def test_duplicate_count_counts_copies_only(micro):
    s, _, _ = micro
    row = profile.survey_duplicate_count(s).first()
    assert (row["rows"], row["distinct_rows"], row["duplicate_rows"]) == (6, 5, 1)


def test_blank_region_is_a_value_not_missing(micro):
    s, _, _ = micro
    nulls = {r["column"]: r["nulls"] for r in profile.survey_null_counts(s).collect()}
    assert nulls["region"] == 0


def test_dimension_with_repeated_key_is_rejected(spark):
    dim = spark.createDataFrame([("PRT", "Europe"), ("PRT", "Asia")], "country string, region string")
    with pytest.raises(DimensionError):
        check_dimension(dim, "country")


def test_correlation_is_pairwise_complete_and_null_on_constant(spark):
    from remotewell.operators.aggregates import correlation_matrix
    df = spark.createDataFrame([(1, 2, 5), (2, 4, 5), (3, 7, 5), (None, 1, 5)], "a int, b int, c int")
    rows = {r["variable"]: r for r in correlation_matrix(
        df, {"a": F.col("a"), "b": F.col("b"), "c": F.col("c")}, digits=4).collect()}
    assert rows["a"]["b"] == 0.9934 and rows["b"]["a"] == 0.9934
    assert rows["a"]["a"] == 1.0 and rows["a"]["c"] is None and rows["c"]["c"] is None


def test_quartiles_interpolate_linearly(spark):
    df = spark.createDataFrame([(1.0,), (3.0,), (4.0,)], "x double")
    row = {r["column"]: r for r in profile.survey_numeric_describe(df).collect()}["x"]
    assert (row["q25"], row["q50"], row["q75"]) == (2.0, 3.0, 3.5)


def test_industry_breakdown_can_keep_no_condition(micro):
    s, _, _ = micro
    got = _rows(survey.industry_breakdown(s, keep_no_condition=True), "industry", "region", "mental_condition")
    assert ("IT", "Europe", "None") in got and ("Retail", "Oceania", "None") in got


def test_region_means_with_leading_numbers(micro):
    _, f, d = micro
    rows = {r["region"]: r for r in indicators.region_indicator_means(f, d, parse="leading").collect()}
    assert rows["Europe"]["life_expectancy_60_avg"] == pytest.approx((15.9 + 14.0) / 2)
    assert rows["Asia"]["life_expectancy_60_avg"] == 20.1


def test_legislation_change_years(spark):
    # A country flips twice, one never changes, one reports a single year, and a
    # year with yes and no together counts as yes.
    rows = [("PRT", "2014", "No"), ("PRT", "2016", "Yes"), ("PRT", "2016", "No"), ("PRT", "2017", "no"),
            ("FRA", "2015", "Yes"), ("FRA", "2018", " yes "), ("JPN", "2017", "No"),
            ("PRT", "2015", "Unknown"), ("PRT", None, "Yes"), (None, "2016", "Yes")]
    f = spark.createDataFrame(rows, "country string, year string, value string").withColumn("code", F.lit("MH_3"))
    got = _rows(indicators.legislation_change_years(f), "country", "year", "has_legislation",
                "previous_year", "previous_has_legislation")
    assert got == [("PRT", 2016, 1, 2014, 0), ("PRT", 2017, 0, 2016, 1)]


def test_respondent_latest_answers(spark):
    import datetime as dt
    t = [dt.datetime(2025, 1, d) for d in range(1, 5)]
    # Made-up respondents: A answers again later; B has two answers submitted at the
    # same moment, the later-received one wins; C's exact copy still counts as a row.
    rows = [("A", t[0], t[0], 3), ("A", t[2], t[2], 5), ("A", t[1], t[3], 1),
            ("B", t[1], t[1], 2), ("B", t[1], t[2], None),
            ("C", t[0], t[0], 4), ("C", t[0], t[0], 4)]
    s = spark.createDataFrame(rows, "respondent_id string, submitted_at timestamp, received_at timestamp, "
                                    "balance_rating int")
    got = _rows(survey.respondent_latest_answers(s), "respondent_id", "submitted_at", "received_at",
                "balance_rating", "submissions")
    assert got == [("A", t[2], t[2], 5, 3), ("B", t[1], t[2], None, 2), ("C", t[0], t[0], 4, 2)]


def test_stress_by_meetings(spark):
    rows = [(2, "High"), (2, "High"), (2, "Low"), (2, None), (5, "Medium"), (None, "High"), (5, "medium ")]
    s = spark.createDataFrame(rows, "virtual_meetings int, stress_level string")
    got = _rows(survey.stress_by_meetings(s), "virtual_meetings", "stress_level", "responses", "pct")
    assert got == [(2, "High", 2, 66.7), (2, "Low", 1, 33.3), (5, "Medium", 1, 50.0), (5, "medium ", 1, 50.0)]
