"""Updates of live tables: resumed fetching, mirroring, and whole runs over rows worked out by hand.

All feed pages, answers and survey files below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pytest

from remotewell import jobs, updates
from remotewell.sources import live, tables


def _day(day: int) -> dt.datetime:
    return dt.datetime(2025, 1, day, 12)


def _page(*records: tuple) -> str:
    names = ("Id", "Value", "SpatialDim", "TimeDim")
    return json.dumps({"value": [dict(zip(names, r)) for r in records]})


FEED = "code string, page bigint, changed_at timestamp, status int, body string"


@pytest.fixture
def folder(spark, tmp_path) -> str:
    """Staffing of two countries, two fetched pages, a feed with three, one survey answer and one file with another."""
    def write(name: str, rows: list[tuple], schema) -> None:
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")

    def fact(i: int, country: str, value: str) -> tuple:
        return i, "MH_6", country, "2020", None, None, None, None, None, value

    write("indicator_facts", [fact(1, "PRT", "10"), fact(2, "PRT", "20"), fact(3, "JPN", "5"), fact(4, "JPN", "7")],
          tables.FACTS_SCHEMA)
    write("indicator_payloads", [(1, "MH_6", 1, _day(5), 200, _page((1, "10", "PRT", 2020), (2, "20", "PRT", 2020))),
                                 (2, "MH_6", 9, _day(5), 200, _page((4, "7", "JPN", 2020)))], tables.PAYLOADS_SCHEMA)
    write("feed_pages", [("MH_6", 1, _day(6), 200, _page((1, "40", "PRT", 2020))),
                         ("MH_6", 2, _day(6), 200, _page((5, "9", "JPN", 2020), (None, "3", "JPN", 2020))),
                         ("MH_6", 3, _day(6), None, None)], FEED)
    write("country_regions", [("PRT", "Europe"), ("JPN", "Asia")], tables.COUNTRY_REGIONS_SCHEMA)
    answer = {"respondent_id": "p", "submitted_at": _day(1), "received_at": _day(1), "balance_rating": 5,
              "isolation_rating": 5, "support_rating": 5, "region": "Europe"}
    write("survey_responses", [tuple(answer.get(n) for n in tables.SURVEY_SCHEMA.fieldNames())], tables.SURVEY_SCHEMA)
    write("survey_files", [(1, "a.csv", _day(9), "respondent_id,submitted_at,balance_rating,isolation_rating,support_rating,region\n"
                                                 "q,2025-01-08T00:00:00Z,3,5,5,Europe\nr,2025-01-08T00:00:00Z,x,5,5,Asia\n"
                                                 "s,2025-01-08T00:00:00Z,1,1,1,Asia\n")],
          "file_id bigint, name string, received_at timestamp, content string")
    return str(tmp_path)


def _overview(df) -> dict:
    return {r.region: (r.balance_norm, r.psychiatrists) for r in df.collect()}


def test_a_stopped_crawl_goes_on_and_extraction_sees_its_pages(spark, folder, tmp_path):
    asked, fails = tmp_path / "asked", tmp_path / "fails"
    asked.mkdir()
    fails.touch()
    bodies = [_page(*([(100 + page, str(page), "PRT", 2020)] if page < 6 else [])) for page in range(12)]

    def fetch(url: str, timeout: float):
        code, page = re.search(r"feed/(\w+)\?\$skip=(\d+)000", url.replace("skip=0&", "skip=0000&")).groups()
        page = int(page)
        if page >= 5 and os.path.exists(fails):
            raise KeyError("the connection is gone")
        with open(f"{asked}/{code}-{page}", "a") as log:
            log.write("x")
        if code != "MH_6":
            return 404, "unknown"
        if page == 2:
            return None, None
        return 200, bodies[page]

    codes = spark.createDataFrame([("MH_6",), ("MH_99",)], "code string")
    current = live.live_tables(spark, folder, "test_crawl")
    with pytest.raises(Exception, match="connection is gone"):
        updates.fetch_indicator_feed(spark, current, codes, "https://example.org/feed", fetch)
    assert {int(r.value) for r in jobs.latest_indicator_extract(spark, current).collect() if r.fact_id >= 100} == {0, 1, 3}
    fails.unlink()
    found = {(r.code, r.status): r.pages for r in
             updates.fetch_indicator_feed(spark, current, codes, "https://example.org/feed", fetch).collect()}
    assert found == {("MH_6", 200): 7, ("MH_6", None): 1, ("MH_99", 404): updates.AHEAD}
    assert {int(r.value) for r in jobs.latest_indicator_extract(spark, current).collect() if r.fact_id >= 100} == {0, 1, 3, 4, 5}
    once = {p.name: p.read_text() for p in asked.iterdir()}
    assert all(text == "x" for name, text in once.items() if name != "MH_6-4") and len(once) == 8 + updates.AHEAD


def test_updates_in_a_row_reach_the_reports(spark, folder):
    current = live.live_tables(spark, folder, "test_chain")
    assert _overview(jobs.regional_overview(spark, current)) == {"Europe": (1.0, 15.0)}
    assert {r.page: r.reason for r in jobs.refresh_indicator_pages(spark, current).collect()} == {
        1: "changed", 2: "new", 3: "new"}
    jobs.upsert_indicator_store(spark, current)
    assert [r.respondent_id for r in jobs.import_survey_files(spark, current).orderBy("respondent_id").collect()] == ["q", "s"]
    # Stored record 2 is no longer on its page, but an update removes nothing.
    assert _overview(jobs.regional_overview(spark, current)) == {"Europe": (0.8, 30.0), "Asia": (0.2, 6.0)}
    assert _overview(jobs.regional_overview(spark, folder)) == {"Europe": (1.0, 15.0)}
    rejects = spark.read.parquet(*tables.table_paths(spark, current, updates.FILE_RECORDS)).where("reason is not null")
    assert [(r.file_id, r.reason, r.fields[2]) for r in rejects.collect()] == [(1, "balance_rating", "x")]


def test_incremental_run_repeats_and_survives_failure(spark, folder):
    expected = {"Europe": (0.8, 30.0), "Asia": (0.2, 6.0)}
    assert _overview(jobs.incremental_etl_run(spark, folder)) == expected
    assert _overview(jobs.incremental_etl_run(spark, folder)) == expected
    current = live.live_tables(spark, folder, "incremental_etl_run")
    held = live.listed(spark, current)
    broken = spark.createDataFrame([("PRT", "Europe"), ("PRT", "Asia")], tables.COUNTRY_REGIONS_SCHEMA)
    broken.write.parquet(f"{folder}/broken")
    live.publish(spark, current, {tables.COUNTRY_REGIONS: [f"{folder}/broken"]})
    with pytest.raises(ValueError):
        jobs.incremental_etl_run(spark, folder)
    after = live.listed(spark, current)
    assert all(after[name] == held[name] for name in (tables.FACTS, tables.SURVEY, "regional_overview"))
    assert len(after[tables.PAYLOADS]) == len(held[tables.PAYLOADS]) + 1  # the page that failed was asked for again


def test_mirrored_store_drops_only_what_the_feed_withdrew(spark, folder):
    """Page 9 is gone with record 4, page 1 lost record 2, page 3 fails; record 3 never was on a fetched page."""
    for _ in range(2):
        found = sorted((r.fact_id, r.value) for r in jobs.mirror_indicator_feed(spark, folder).collect())
        assert found == [(1, "40"), (3, "5"), (5, "9")]


def test_a_failed_page_withdraws_nothing(spark, folder):
    feed = spark.createDataFrame([("MH_6", 1, _day(6), 500, None)], FEED)
    current = live.live_tables(spark, folder, "test_failed_page")
    stored, failed = updates.mirror_feed(spark, current, feed, updates.answers_from_table(feed))
    assert sorted(r.fact_id for r in stored.collect()) == [1, 2, 3]
    assert [tuple(r) for r in failed.collect()] == [("MH_6", 500, 1)]


def test_lots_of_requests_grow_with_what_is_answered(spark, folder, monkeypatch):
    monkeypatch.setattr(updates, "TOGETHER", 2)
    feed = spark.createDataFrame([("MH_6", i, _day(6), 200, _page((100 + i, "1", "PRT", 2020))) for i in range(40)], FEED)
    answer, lots = updates.answers_from_table(feed), []
    stored, _ = updates.mirror_feed(spark, live.live_tables(spark, folder, "test_lots"), feed,
                                    lambda requests: (lots.append(requests.count()), answer(requests))[1])
    assert lots == [2, 2, 4, 8, 16, 8]
    assert {r.fact_id for r in stored.collect()} >= set(range(100, 140))


def test_only_new_fetches_are_parsed(spark, folder, monkeypatch):
    current, parsed = live.live_tables(spark, folder, "test_parsing"), []
    real = updates.extract.parse_pages
    monkeypatch.setattr(updates.extract, "parse_pages", lambda df: df if "records" in df.columns else (
        parsed.append(sorted(r.fetch_id for r in df.select("fetch_id").collect())), real(df))[1])
    jobs.extract_indicators(spark, current)
    jobs.latest_indicator_extract(spark, current)
    assert parsed == [[1, 2]]
    jobs.refresh_indicator_pages(spark, current)
    jobs.payload_fetch_status(spark, current)
    assert len(parsed) == 2 and len(parsed[1]) == 3


def test_reports_read_the_parsed_store_until_it_changes(spark, folder):
    current = live.live_tables(spark, folder, "test_typed")
    jobs.typed_indicator_facts(spark, current)
    assert "value_num" in updates.current_facts(spark, current).columns
    assert _overview(jobs.regional_overview(spark, current)) == {"Europe": (1.0, 15.0)}
    jobs.refresh_indicator_pages(spark, current)
    jobs.upsert_indicator_store(spark, current)
    assert _overview(jobs.regional_overview(spark, current)) == {"Europe": (1.0, 30.0)}
