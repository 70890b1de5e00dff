"""Answer reports, record history, page refresh and file import on rows worked out by hand.

All answers, comments and file contents below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from remotewell import jobs
from remotewell.plans import answers
from remotewell.sources.survey_files import parse_survey_files
from remotewell.sources.tables import SURVEY_SCHEMA

PAYLOADS = "fetch_id bigint, code string, page int, requested_at timestamp, status int, body string"


def _survey(spark, *rows: dict):
    names = SURVEY_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(row.get(n) for n in names) for row in rows], SURVEY_SCHEMA)


def _day(day: int, year: int = 2024) -> dt.datetime:
    return dt.datetime(year, 1, day, 12, tzinfo=dt.timezone.utc)


def test_associations_of_determined_and_unrelated_answers(spark):
    rows = [{"gender": g, "region": r, "industry": g.lower()} for g in "AB" for r in ("x", "")]
    found = {(r.column_a, r.column_b): (r.rows, r.cramers_v)
             for r in answers.answer_associations(_survey(spark, *rows, {"gender": "C"})).collect()}
    assert len(found) == 66
    assert found["gender", "industry"] == (4, pytest.approx(1))
    assert found["gender", "region"] == (4, pytest.approx(0, abs=1e-7))
    assert found["gender", "job_role"] == (0, None)


def test_comment_words_count_once_per_comment(spark):
    rows = [("None", "Good, good DAY"), ("None", "12"), ("Burnout", "day\toff"), (None, "day"), ("Burnout", None)]
    df = _survey(spark, *[{"mental_condition": c, "comments": t} for c, t in rows])
    found = {(r[0], r[1]): tuple(r)[2:] for r in answers.comment_words_by_condition(df).collect()}
    assert found == {("Nenhuma", "good"): (1, 0.5, pytest.approx(1 / 3)), ("Nenhuma", "day"): (1, 0.5, pytest.approx(2 / 3)),
                     ("Burnout", "day"): (1, 1.0, pytest.approx(2 / 3)), ("Burnout", "off"): (1, 1.0, pytest.approx(1 / 3))}


def test_null_traits_form_one_combination(spark):
    rows = [{"respondent_id": i, "age": a, "mental_condition": c}
            for i, a, c in [("p", None, "None"), ("p", None, None), ("q", None, ""), ("q", 30, None)]]
    found = {r.age: (r.respondents, r.conditions) for r in answers.reidentification_groups(_survey(spark, *rows)).collect()}
    assert found == {None: (2, 2), 30: (1, 0)}


def test_stray_spellings_take_the_usual_form_once_and_for_all(spark):
    regions = ["Europe", "Europe", "europe", " EUROPE ", "Europa", "asia", "Asia", "", None]
    df = _survey(spark, *[{"region": r, "comments": " Europe"} for r in regions])
    once = answers.conform_survey_text(df, answers.stray_spellings(df))
    assert once.columns == df.columns
    assert sorted(str(r.region) for r in once.collect()) == sorted(["Europe"] * 4 + ["Europa", "Asia", "Asia", "", "None"])
    assert {r.comments for r in once.collect()} == {" Europe"}
    assert answers.stray_spellings(once).isEmpty()


def test_staffing_follows_the_posting_and_the_latest_reported_year(spark):
    survey = _survey(spark, *[{"respondent_id": "p", "submitted_at": _day(d, y), "balance_rating": 5,
                               "isolation_rating": 5, "support_rating": 5} for d, y in [(1, 2020), (3, 2021), (3, 2021), (9, 2021)]])
    postings = spark.createDataFrame([("p", _day(2, 2021), "PRT"), ("p", _day(2, 2021), "PRT"), ("p", _day(9, 2021), None)],
                                     "respondent_id string, since timestamp, country string")
    facts = spark.createDataFrame(
        [("MH_6", "PRT", "2019.0", "2"), ("MH_6", "PRT", "2019", "4"), ("MH_6", "PRT", "2022", "9"),
         ("MH_6", "PRT", "2020", "1,5"), ("MH_7", "PRT", "2021", "1e1")], "code string, country string, year string, value string")
    found = answers.survey_with_country_staffing(survey, postings, facts).collect()
    assert sorted((r.submitted_at.day, str(r.country), r.psychiatrists, r.nurses, r.psychologists) for r in found) == [
        (1, "None", None, None, None), (3, "PRT", 3.0, 10.0, None), (3, "PRT", 3.0, 10.0, None), (9, "None", None, None, None)]
    assert all(r.wellness_index == pytest.approx(2 / 3) for r in found)


def test_refresh_asks_for_new_failed_and_changed_pages_only(spark, tmp_path):
    good = '{"value": []}'
    spark.createDataFrame([(7, "MH_6", p, _day(5), s, good) for p, s in [(1, 200), (2, 500), (3, 200)]],
                          PAYLOADS).write.parquet(f"{tmp_path}/indicator_payloads.parquet")
    spark.createDataFrame([(1, "MH_6", _day(4), 200, good), (2, "MH_6", _day(4), None, None), (3, "MH_6", _day(6), 200, good),
                           (4, "MH_6", _day(4), 200, good)], "page bigint, code string, changed_at timestamp, status int, body string"
                          ).write.parquet(f"{tmp_path}/feed_pages.parquet")
    first = jobs.refresh_indicator_pages(spark, str(tmp_path)).collect()
    assert {r.page: r.reason for r in first} == {2: "failed", 3: "changed", 4: "new"}
    assert len({r.fetch_id for r in first} | {7}) == 4
    assert [r.page for r in jobs.refresh_indicator_pages(spark, str(tmp_path)).collect()] == [2]


def test_survey_files_keep_text_and_set_bad_records_aside(spark):
    content = ("\ufeffcomments,respondent_id,submitted_at,age,hours_per_week,extra\r\n"
               '"a, ""b""\nc",p,2024-07-23T18:16:08Z,+30,40.5,x\r\n\r\n'
               "None, q,2024-07-23T18:16:08Z,,,\n"
               "short,r\n,,2024-07-23T18:16:08Z,1,1,\n,s,2024-07-23,1,1,\n,t,2024-07-23T18:16:08Z,1.5,1,\n"
               ",u,2024-07-23T18:16:08Z,1,1e3,")
    files = spark.createDataFrame([(1, _day(1), content), (2, _day(1), None), (3, _day(1), "")],
                                  "file_id bigint, received_at timestamp, content string")
    found = parse_survey_files(files).cache()
    good = found.where("reason is null").orderBy(F.desc("age")).collect()
    assert [(r.respondent_id, r.comments, r.age, r.hours_per_week, r.region) for r in good] == [
        ("p", 'a, "b"\nc', 30, 40.5, None), (" q", "None", None, None, None)]
    assert sorted(r.reason for r in found.where("reason is not null").collect()) == [
        "age", "hours_per_week", "number of fields", "respondent_id", "submitted_at"]
