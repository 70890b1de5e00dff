"""Approximate nearest neighbours with navigable small-world graphs.

Each shard of the vectors has a hierarchical graph of its own, stored as flat
arrays of neighbour numbers.  Every vector is on the lowest layer and a sixteenth
of each layer on the next.  A search goes down from the top layer and widens to a
beam on the lowest.  Links are chosen among a vector's nearest, skipping those
that lie closer to an earlier link than to the vector itself, so that links lead
in all directions.  Equal vectors are one node of the graph.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remotewell.llm.vectors import finite_vectors, search_blocks

SHARD_ROWS = 8192
LINKS = 24
NEAREST = 48
LAYER_RATIO = 16
BEAM = 96


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(-1)[..., :, None] + (b * b).sum(-1)[..., None, :] - 2 * (a @ b.swapaxes(-1, -2)), 0)


def link_layer(vec: np.ndarray) -> np.ndarray:
    """Up to ``LINKS`` neighbour numbers per row, -1 in unused places."""
    count, near = len(vec), min(NEAREST, len(vec) - 1)
    out = np.full((count, LINKS), -1, np.int32)
    if near < 1:
        return out
    chosen = []
    for i in range(0, count, 256):
        rows = np.arange(i, min(count, i + 256))
        far = _squares(vec[rows], vec)
        far[np.arange(len(rows)), rows] = np.inf
        picked = np.argpartition(far, near - 1, axis=1)[:, :near]
        order = np.argsort(np.take_along_axis(far, picked, 1), axis=1, kind="stable")
        picked = np.take_along_axis(picked, order, 1)
        own, between = np.take_along_axis(far, picked, 1), _squares(vec[picked], vec[picked])
        kept = np.zeros(picked.shape, bool)
        for j in range(near):
            blocked = (kept & (between[:, j] < own[:, j, None])).any(1)
            kept[:, j] = ~blocked & (kept.sum(1) < LINKS // 2)
        row, place = np.nonzero(kept)
        chosen.append((rows[row], picked[row, place], own[row, place]))
    a, b, far = (np.concatenate(x) for x in zip(*chosen))
    # Links count both ways; a node with too many keeps its own and the shortest of the others.
    a, b, far, back = np.concatenate([a, b]), np.concatenate([b, a]), np.tile(far, 2), np.repeat([0, 1], len(a))
    order = np.lexsort([far, back, a])
    a, b = a[order], b[order]
    _, once = np.unique(a.astype(np.int64) * count + b, return_index=True)
    once.sort()
    a, b = a[once], b[once]
    place = np.arange(len(a)) - np.searchsorted(a, a)
    fits = place < LINKS
    out[a[fits], place[fits]] = b[fits]
    return out


def build_graph(ids: np.ndarray, vec: np.ndarray) -> dict:
    """The graph of a shard; ``ids`` are ascending."""
    raw = np.ascontiguousarray(vec + np.zeros(1, vec.dtype))  # turns -0.0 into 0.0
    _, first, node = np.unique(raw.view(np.dtype((np.void, raw.itemsize * raw.shape[1]))).ravel(),
                               return_index=True, return_inverse=True)
    order = np.argsort(node, kind="stable")
    short = raw[first].astype(np.float32)
    # Layer membership is a fixed random draw, so a shard always has the same graph.
    height = np.floor(-np.log(1 - np.random.default_rng(0).random(len(first))) / np.log(LAYER_RATIO))
    layers = []
    for level in range(int(height.max()) + 1):
        members = np.flatnonzero(height >= level).astype(np.int32)
        links = link_layer(short[members])
        layers.append((members, np.where(links >= 0, members[links], -1).astype(np.int32)))
    return {"vec": raw[first], "ids": ids[order], "ends": np.cumsum(np.bincount(node)), "layers": layers}


def follow_links(vec: np.ndarray, place: np.ndarray, links: np.ndarray, asked: np.ndarray, start: np.ndarray,
                 width: int) -> np.ndarray:
    """For each query the ``width`` nearest nodes reached over ``links`` from its ``start`` nodes, nearest first."""
    every, count = np.arange(len(asked))[:, None], len(vec)
    seen = np.zeros((len(asked), count + 1), bool)
    seen[:, count] = True

    def distances(nodes: np.ndarray) -> np.ndarray:
        # Most places are unused, as most links lead to nodes seen before.
        out = np.full(nodes.shape, np.inf, vec.dtype)
        query, column = np.nonzero(nodes < count)
        gap = vec[nodes[query, column]] - asked[query]
        out[query, column] = np.einsum("nd,nd->n", gap, gap)
        return out

    nodes = np.full((len(asked), width), count)
    nodes[:, :start.shape[1]] = start[:, :width]
    far, done = distances(nodes), nodes == count
    np.put_along_axis(seen, nodes, True, 1)
    while not done.all():
        # The nearest nodes not yet followed, two at a time.
        turn = np.argsort(np.where(done, np.inf, far), axis=1, kind="stable")[:, :2]
        follow = np.where(np.take_along_axis(done, turn, 1), count, np.take_along_axis(nodes, turn, 1))
        np.put_along_axis(done, turn, True, 1)
        new = np.where((follow < count)[:, :, None], links[place[np.minimum(follow, count - 1)]], -1)
        new = np.sort(np.where(new >= 0, new, count).reshape(len(asked), -1), axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = count
        new[seen[every, new]] = count
        np.put_along_axis(seen, new, True, 1)
        nodes, far = np.hstack([nodes, new]), np.hstack([far, distances(new)])
        done = np.hstack([done, new == count])
        order = np.argsort(far, axis=1, kind="stable")[:, :width]
        nodes, far, done = (np.take_along_axis(x, order, 1) for x in (nodes, far, done))
    return nodes


def nearest_nodes(graph: dict, asked: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` nearest nodes found for each query, nearest first, from the top layer down to the lowest.

    Unused places hold the number of nodes.
    """
    short, layers = graph["vec"].astype(np.float32, copy=False), graph["layers"]
    near = np.repeat(layers[-1][0][None, :8], len(asked), 0)
    for level in range(len(layers) - 1, -1, -1):
        members, links = layers[level]
        place = np.zeros(len(short), np.int64)
        place[members] = np.arange(len(members))
        near = follow_links(short, place, links, asked.astype(np.float32), near,
                            min(8 if level else width, len(short)))
    return near


def search_graph(graph: dict, ids: np.ndarray, asked: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(query number, id, distance) of the ``k`` nearest found of each query, its own row left out."""
    vec, ends = graph["vec"], graph["ends"]
    starts = np.concatenate([[0], ends[:-1]])
    out = []
    for i in range(0, len(asked), 256):
        part = asked[i:i + 256]
        near = nearest_nodes(graph, part, max(BEAM, 2 * k))
        query, column = np.nonzero(near < len(vec))
        node = near[query, column]
        gap = vec[node].astype(np.float64) - part[query].astype(np.float64)
        far = np.sqrt((gap * gap).sum(1))
        # The k + 1 smallest ids of a node are all that can matter, one of them being the query's own.
        copies = np.minimum(ends[node] - starts[node], k + 1)
        row = np.repeat(np.arange(len(node)), copies)
        found = graph["ids"][starts[node][row] + np.arange(len(row)) - np.repeat(np.cumsum(copies) - copies, copies)]
        query, far = query[row] + i, far[row]
        other = found != ids[query]
        query, found, far = query[other], found[other], far[other]
        order = np.lexsort([found, far, query])
        query, found, far = query[order], found[order], far[order]
        best = np.arange(len(query)) - np.searchsorted(query, query) < k
        out.append((query[best], found[best], far[best]))
    return tuple(np.concatenate(x) for x in zip(*out))


def nearest_neighbours(df: DataFrame, asked: Column, k: int = 10, key: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors found for each query, by Euclidean distance.

    ``asked`` is a condition on ``vec_id`` that selects the queries; candidates are
    all rows but the query's own.  Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``, the distance in double precision; ties go to the
    smaller id.  Null and zero vectors and those with null or non-finite
    components take no part.  Vectors are of one length; keys are unique integers.
    """
    return search_blocks(finite_vectors(df, key, vector, zero=False), asked, k, SHARD_ROWS, build_graph,
                         lambda graph, ids, part: search_graph(graph, ids, part, k), "double", F.col("score").asc())
