"""Near-duplicate vectors and hard negatives against brute force, over several shards and blocks."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from remotewell.llm import hard_negatives as mining
from remotewell.llm import vector_duplicates as duplicates

NAN, INF = float("nan"), float("inf")
SCHEMA = "vec_id long, embedding array<float>, label int, component_id string, vec string"


@pytest.fixture(scope="module")
def vectors():
    """Three labels; vectors lie in tight and loose clusters, one of them large, and some are copies or multiples."""
    draw = np.random.default_rng(3)
    centre = draw.normal(0, 1, (60, 12))
    of = np.concatenate([np.zeros(500, int), draw.integers(0, 60, 1100)])
    vec = (centre[of] + draw.normal(0, 0.2, (1600, 12))).astype(np.float32)
    vec[900:960] = vec[3]
    vec[960:980] = 2 * vec[3]
    vec[1000:1040] = vec[1000]
    return vec, np.where(np.arange(1600) % 3 == 0, 0, of % 3)


@pytest.fixture(scope="module")
def table(spark, vectors):
    rows = [(i, v.tolist(), int(label), "x", "y") for i, (v, label) in enumerate(zip(*vectors))]
    bad = [None, [], [NAN] * 12, [INF] * 12, [None] * 12]
    rows += [(2000 + 100 * i, v, 1, None, None) for i, v in enumerate(bad)]
    return spark.createDataFrame([*rows, (3000, rows[3][1], None, None, None)], SCHEMA)


def _components(linked: np.ndarray) -> np.ndarray:
    root = np.arange(len(linked))
    while True:
        new = np.minimum(root, np.where(linked, root[None, :], len(root)).min(1))
        if (new == root).all():
            return root
        root = new


def test_links_and_components_over_several_shards(monkeypatch, spark, table, vectors):
    monkeypatch.setattr(duplicates, "SHARD_ROWS", 150)
    found = duplicates.near_duplicate_vectors(table).toPandas().set_index("vec_id").sort_index()
    vec, label = vectors
    unit = vec.astype(float) / np.linalg.norm(vec.astype(float), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label[None, :])
    np.fill_diagonal(linked, False)
    assert found.index.tolist() == [*range(1600), 2000, 2100, 2200, 2300, 2400, 3000]
    own = found.loc[:1599]
    assert (own["n_links"].to_numpy() <= linked.sum(1)).all()
    assert own["n_links"].sum() >= 0.98 * linked.sum()
    root = _components(linked)
    assert (own["component_id"].to_numpy() == root).mean() >= 0.99
    assert (found["kept"] == (found.index == found["component_id"])).all()
    assert found.loc[2000:, "n_links"].eq(0).all() and found.loc[2000:, "kept"].all()


def test_dense_groups_are_linked_whole(monkeypatch, spark):
    """Hundreds of vectors all near each other fill every beam."""
    draw = np.random.default_rng(5)
    vec = np.ones(8) + draw.normal(0, 0.02, (400, 8))
    df = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vec)], "vec_id long, embedding array<double>, label int")
    monkeypatch.setattr(duplicates, "SHARD_ROWS", 250)
    found = duplicates.near_duplicate_vectors(df).toPandas()
    assert found["n_links"].eq(399).all() and found["component_id"].eq(0).all()


def test_a_beam_too_narrow_is_found_by_the_audit(monkeypatch, vectors):
    """The first beams find next to nothing here; the audit must notice."""
    vec = vectors[0].astype(float)
    shard, graph = duplicates.build_shard(np.arange(1600), vec, np.ones(1600, np.int64))
    truth = shard["vec"] @ shard["vec"].T >= 0.93
    real = duplicates.nearest_nodes

    def blind(graph, asked, width):
        near = real(graph, asked, width)
        return near if width > 100 else np.full_like(near, len(graph["vec"]))

    monkeypatch.setattr(duplicates, "nearest_nodes", blind)
    linked = duplicates.find_links(graph, shard["vec"], shard["vec"], 0.93)
    assert (linked & truth).sum() >= 0.98 * truth.sum() and not (linked & ~truth).any()


def test_dense_rows_are_searched_once(monkeypatch, vectors):
    """Wider and wider beams for rows with many links took far longer than comparing these exactly."""
    vec = np.unique(vectors[0].astype(float), axis=0)
    shard, graph = duplicates.build_shard(np.arange(len(vec)), vec, np.ones(len(vec), np.int64))
    real, asked = duplicates.nearest_nodes, []

    def counted(graph, rows, width):
        asked.append(len(rows) * width)
        return real(graph, rows, width)

    monkeypatch.setattr(duplicates, "nearest_nodes", counted)
    linked = duplicates.find_links(graph, shard["vec"], shard["vec"], 0.93)
    truth = shard["vec"] @ shard["vec"].T >= 0.93
    assert truth.sum(1).max() > 100 and (linked & truth).sum() >= 0.98 * truth.sum()
    assert 0 < sum(asked) <= 32 * len(vec)


def _mined(vec: np.ndarray, label: np.ndarray, anchors: range) -> list[tuple]:
    whole = np.floor(256 * vec.astype(float)).astype(int)
    out = []
    for a in anchors:
        score = whole @ whole[a]
        order = [i for i in np.lexsort([np.arange(len(score)), -score]) if i != a]
        for p in [i for i in order if label[i] == label[a]][:5]:
            near = [i for i in order if label[i] != label[a] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            out += [(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(near[:5], 1)]
    return out


@pytest.mark.parametrize("block", [130, 5000])
def test_hard_negatives_are_exact(monkeypatch, table, vectors, block):
    monkeypatch.setattr(mining, "BLOCK_ROWS", block)
    monkeypatch.setattr(mining, "TOGETHER", 7)
    found = mining.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    expected = _mined(*vectors, range(0, 1600, 10))
    assert len(expected) > 100 and sorted(map(tuple, found)) == sorted(expected)


def test_equal_scores_and_few_rows(spark):
    rows = [(0, [1.0, 0.0], "a"), (1, [1.0, 0.0], "a"), (2, [1.0, 0.0], "b"), (3, [1.0, 0.0], "b"), (4, [-1.0, 0.0], "b"),
            (5, [0.5, 0.0], "b"), (6, [-1.0, 0.0], "c"), (7, [1.0, 0.0], "a")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")
    found = sorted(tuple(r)[:4] for r in mining.hard_negatives(df, F.col("vec_id").isin(0, 6)).collect())
    assert found == [(0, 1, 1, 2), (0, 1, 2, 3), (0, 7, 1, 2), (0, 7, 2, 3)]


def test_empty_tables(table):
    assert mining.hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert duplicates.near_duplicate_vectors(table.limit(0)).count() == 0
