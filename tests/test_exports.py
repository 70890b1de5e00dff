"""Exports are replaced as a whole, and survive a run without usable input."""

from __future__ import annotations

from remotewell import jobs
from remotewell.operators.profiling import approx_distinct_counts
from remotewell.sources import store

PAYLOADS = "fetch_id bigint, code string, page int, requested_at timestamp, status int, body string"


def _folder(spark, tmp_path, name: str, bodies: list[tuple[int, str]]) -> str:
    rows = [(i, "MH_6", i, None, status, body) for i, (status, body) in enumerate(bodies)]
    spark.createDataFrame(rows, PAYLOADS).write.parquet(f"{tmp_path}/{name}/indicator_payloads.parquet")
    return f"{tmp_path}/{name}"


def test_second_extraction_replaces_the_first_and_an_unusable_one_keeps_it(spark, tmp_path):
    page = '{{"value": [{{"Id": {}, "Value": "2.5"}}]}}'
    first, second, broken = (_folder(spark, tmp_path, str(i), bodies) for i, bodies in enumerate(
        ([(200, page.format(1))], [(200, page.format(2))], [(500, page.format(3)), (200, "<html>")])))
    assert [r.fact_id for r in jobs.extract_indicators(spark, first).collect()] == [1]
    assert [(r.fact_id, r.code) for r in jobs.extract_indicators(spark, second).collect()] == [(2, "MH_6")]
    assert [r.fact_id for r in jobs.extract_indicators(spark, broken).collect()] == [2]


def test_latest_version_is_the_last_commit(spark, tmp_path):
    for i in range(10):
        store.commit_version(spark.range(i, i + 1), f"{tmp_path}/table")
        assert store.read_latest(spark, f"{tmp_path}/table").first()[0] == i


def test_small_domains_are_counted_exactly(spark):
    df = spark.range(3000).selectExpr("cast(id % 700 as string) as a", "if(id % 2 = 0, '', null) as b")
    assert {r[0]: r[1] for r in approx_distinct_counts(df).collect()} == {"a": 700, "b": 1}
