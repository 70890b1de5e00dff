"""Vector searches against brute force, with unusable and repeated vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from remotewell.llm import neighbours, top_k, vectors

NAN, INF = float("nan"), float("inf")


@pytest.fixture(scope="module")
def table(spark):
    draw = np.random.default_rng(0)
    vec = draw.normal(0, 0.2, (1500, 16)).astype(np.float32)
    vec[700:760] = vec[5]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vec)]
    bad = [None, [], [NAN] * 16, [INF] * 16, [None] * 16]
    rows += [(2000 + 10 * i, v, None) for i, v in enumerate(bad)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank string"), vec


def test_nearest_neighbours_recall_and_scores(table):
    df, vec = table
    zero = df.limit(1).selectExpr("3000L as vec_id", "array_repeat(cast(0 as float), 16) as embedding", "rank")
    rows = neighbours.nearest_neighbours(df.union(zero), F.col("vec_id") % 50 == 0).toPandas()
    assert set(rows["query_id"]) == set(range(0, 1500, 50)) and 3000 not in set(rows["vec_id"])
    exact, hits = vec.astype(float), 0
    for query, found in rows.groupby("query_id"):
        far = np.sqrt(((exact - exact[query]) ** 2).sum(1))
        assert np.allclose(found["score"], far[found["vec_id"]], rtol=1e-12)
        assert found["rank"].tolist() == list(range(1, 11))
        far[query] = np.inf
        hits += len(set(np.lexsort([np.arange(len(far)), far])[:10]) & set(found["vec_id"]))
    assert hits >= 0.9 * len(rows)
    copies = rows[rows["query_id"] == 700].sort_values("rank")["vec_id"].tolist()
    assert copies == [5, *range(701, 710)]


def test_top_inner_products_are_exact(table):
    df, vec = table
    rows = top_k.top_inner_products(df, F.col("vec_id") % 50 == 0).toPandas()
    whole = np.floor(256 * vec.astype(float)).astype(int)
    assert len(rows) == 150
    for query, found in rows.groupby("query_id"):
        score = whole @ whole[query]
        score[query] = -10**12
        best = np.lexsort([np.arange(len(score)), -score])[:5]
        found = found.sort_values("rank")
        assert found["vec_id"].tolist() == best.tolist() and found["score"].tolist() == score[best].tolist()


def test_many_shards_and_blocks_meet_without_a_join(table, monkeypatch):
    df, vec = table
    monkeypatch.setattr(top_k, "SHARD_ROWS", 200)
    monkeypatch.setattr(vectors, "BLOCK", 8)
    found = top_k.top_inner_products(df, F.col("vec_id") % 50 == 0)
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
    rows, whole = found.toPandas(), np.floor(256 * vec.astype(float)).astype(int)
    for query, own in rows.groupby("query_id"):
        score = whole @ whole[query]
        score[query] = -10**12
        assert own.sort_values("rank")["vec_id"].tolist() == np.lexsort([np.arange(len(score)), -score])[:5].tolist()
    assert len(rows) == 150


def test_empty_tables_and_few_vectors(table):
    df, _ = table
    for search in (neighbours.nearest_neighbours, top_k.top_inner_products):
        assert search(df.limit(0), F.lit(True)).count() == 0
        assert search(df.where("vec_id < 3"), F.col("vec_id") == 0).count() == 2
        assert search(df.where("vec_id < 1"), F.lit(True)).count() == 0
