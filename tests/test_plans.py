"""Shape of the physical plans: the properties that keep the reports fast on large tables.

No report pairs rows without an equality key; filters and column pruning
reach the Parquet scans; groupings combine map-side before their shuffle;
windows run over aggregates, never over stored rows.
"""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest

from remotewell import jobs

# Jobs that write output or run streams when called; their plans are covered elsewhere.
WRITING = {"survey_stream_ingest", "survey_stream_regional_wellness", "indicator_payload_stream_extract",
           "load_tables", "full_etl_run", "mirror_indicator_feed", "incremental_etl_run", "csv_survey_etl_run"}

REPORTS = sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                 if not name.startswith("_") and fn.__module__ == jobs.__name__ and name not in WRITING)


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(autouse=True)
def plan_before_writing(monkeypatch):
    """Jobs that export return a scan of what they wrote; the plan of interest is the one they write."""
    monkeypatch.setattr(jobs, "_exported", lambda spark, name, df, partition_by=None: df)


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize("name", REPORTS)
def test_no_report_pairs_rows_without_a_key(spark, folder, name):
    plan = _plan(getattr(jobs, name)(spark, folder))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_code_filter_and_pruning_reach_the_scan(spark, folder):
    plan = _plan(jobs.workforce_by_country_year(spark, folder))
    assert "PushedFilters: [In(code, [MH_6,MH_7,MH_9])" in plan
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert scans and all("source" not in s and "dim2" not in s for s in scans)


def test_latest_answer_is_combined_before_the_shuffle(spark, folder):
    plan = _plan(jobs.respondent_latest_answers(spark, folder))
    tree = plan.split("\n\n")[0]
    assert "Window" not in tree
    below_shuffle = tree[tree.index("Exchange"):]
    assert "Aggregate" in below_shuffle and "partial_max" in plan


def test_legislation_window_runs_over_country_years(spark, folder):
    plan = _plan(jobs.legislation_change_years(spark, folder))
    tree = plan.split("\n\n")[0]
    assert tree.index("Window") < tree.index("HashAggregate")
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert any("EqualTo(code,MH_3)" in line for line in pushed)


def test_dimension_lookup_is_broadcast(spark, folder):
    plan = _plan(jobs.facts_with_region(spark, folder))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
