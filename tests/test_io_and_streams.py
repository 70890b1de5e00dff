"""Sources, sinks, stores and streams: round trips, restarts and all-or-nothing loads."""

from __future__ import annotations

import tempfile
import uuid

import pytest

from remotewell import jobs, streaming
from remotewell.sources import store, tables

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="remotewell-io-")


def _derby_url() -> str:
    return f"jdbc:derby:memory:t{uuid.uuid4().hex[:12]};create=true"


def test_versioned_store_ignores_interrupted_writes(spark):
    root = _scratch() + "/store"
    first = store.commit_version(spark.range(3), root)
    # A folder without the completion marker stands for a write that stopped midway.
    spark.range(100).write.parquet(f"{root}/v=99991231T000000-deadbeef/data")
    assert store.latest_version(spark, root).endswith(first.rsplit("/", 1)[-1])
    assert store.read_latest(spark, root).count() == 3
    store.commit_version(spark.range(5), root)
    assert store.read_latest(spark, root).count() == 5


def _derby_tables(spark, url: str) -> set[str]:
    return {r[0] for r in spark.read.jdbc(url, "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') t",
                                          properties=DERBY).collect()}


def _split_source(spark, data_root, name, folder, parts):
    src = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
    first, second = src.randomSplit([0.5, 0.5], seed=7)
    first.repartition(parts).write.parquet(folder)
    return src, second


def test_survey_ingest_restart_neither_loses_nor_repeats(spark, data_root):
    base = _scratch()
    source, table, ck = f"{base}/in", f"{base}/out", f"{base}/ck"
    src, later = _split_source(spark, data_root, tables.SURVEY, source, 3)
    streaming.survey_ingest(spark, source, table, ck, max_files=1).awaitTermination()
    later.repartition(2).write.mode("append").parquet(source)
    streaming.survey_ingest(spark, source, table, ck, max_files=1).awaitTermination()
    streaming.survey_ingest(spark, source, table, ck).awaitTermination()
    out = spark.read.parquet(table)
    assert out.count() == src.count()
    assert out.drop("received_date").exceptAll(src).count() == 0
    assert src.exceptAll(out.drop("received_date")).count() == 0


def test_regional_wellness_restart_does_not_double_count(spark, data_root):
    base = _scratch()
    source, table, ck = f"{base}/in", f"{base}/out", f"{base}/ck"
    src, later = _split_source(spark, data_root, tables.SURVEY, source, 2)
    streaming.survey_regional_wellness(spark, source, table, ck, max_files=1).awaitTermination()
    later.write.mode("append").parquet(source)
    streaming.survey_regional_wellness(spark, source, table, ck).awaitTermination()
    streaming.survey_regional_wellness(spark, source, table, ck).awaitTermination()
    got = {r["region"]: r["responses"] for r in store.read_latest(spark, table).collect()}
    assert len(store.complete_versions(spark, table)) <= 3
    want = {r["region"]: r["count"] for r in src.where("region IS NOT NULL").groupBy("region").count().collect()}
    assert got == want


def test_full_run_writes_every_output_and_loads(spark, data_root):
    log = jobs.full_etl_run(spark, f"{data_root}/sf0.001")
    rows = {(r["step"], r["output"]): r["rows"] for r in log.collect()}
    assert rows[("extract", "indicators")] > 0
    assert rows[("store", "typed_facts")] > 0
    assert rows[("survey", "clean_survey")] == tables.read_survey(spark, f"{data_root}/sf0.001").count()
    assert rows[("survey", "survey_sample")] == 20
    assert ("load", "life_expectancy_at_60") in rows
    assert rows[("load", "dados_transformados")] == 0
