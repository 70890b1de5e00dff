"""Exact top-k inner products over an impact-ordered index.

Vector components are whole numbers.  The postings of a shard (which vector has
which component) are stored in segments by the magnitude of the component,
largest first, each with most of what the vectors have left.  A search adds up scores segment by segment.  What the segments
to come can still add to a score is bounded by the lengths of the query and of
the vector's remaining part.  Once these bounds prove that few vectors can be
among the best, exactly those are scored from all their components.
"""

from __future__ import annotations

from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remotewell.llm.vectors import finite_vectors, search_blocks

SHARD_ROWS = 8192
#: Mean number of possible members per query at which scoring them costs less than another segment.
FEW = 32
#: Part of the vectors' squares that a segment takes at least of what those before it left.
COVERED = 0.75
#: Queries scored at once; their scores with a shard stay in the processor's cache.
TOGETHER = 64


def build_segments(ids: np.ndarray, vec: np.ndarray, scale: int) -> dict:
    """The index of a shard: postings by descending impact, and what is left of each vector after each segment."""
    whole = np.floor(vec.astype(np.float64) * scale)
    impact = np.frexp(np.abs(whole))[1]  # the number of binary digits
    segments, top, most = [], np.inf, (whole * whole).sum()
    for level in np.unique(impact[whole != 0])[::-1]:
        rest = (np.where(impact < level, whole, 0) ** 2).sum(1)
        if rest.sum() <= (1 - COVERED) * most:
            at = np.flatnonzero((impact >= level) & (impact < top) & (whole != 0))
            segments.append((at, whole.ravel()[at], np.sqrt(rest) * (1 + 1e-9)))
            top, most = level, rest.sum()
    return {"ids": ids, "whole": whole.astype(np.int64), "segments": segments}


def search_segments(index: dict, ids: np.ndarray, asked: np.ndarray, k: int, scale: int) -> tuple[np.ndarray, ...]:
    """(query number, id, score) of the ``k`` highest scores of each query, its own row left out."""
    whole, segments = index["whole"], index["segments"]

    @cache
    def dense(segment: int) -> np.ndarray:
        held = np.zeros(whole.shape)
        held.ravel()[segments[segment][0]] = segments[segment][1]
        return held.T

    out, stretches = [], np.arange(0, len(whole), max(1, min(32, len(whole) // (4 * k))))
    for i in range(0, len(asked), TOGETHER):
        part = np.floor(asked[i:i + TOGETHER].astype(np.float64) * scale)
        length = np.sqrt((part * part).sum(1))[:, None]
        score = np.zeros((len(part), len(whole)))
        own = ids[i:i + TOGETHER, None] == index["ids"][None, :]
        possible = ~own
        for segment, (_, _, left) in enumerate(segments):
            score += part @ dense(segment)
            margin = length * left + 1e-9 * np.abs(score)
            least = score - margin
            least[own] = -np.inf
            # The best of each stretch of rows are k different rows, so the k-th of them is a lower limit.
            best = np.maximum.reduceat(least, stretches, axis=1)
            if best.shape[1] > k:
                margin += score
                possible = margin >= np.partition(best, -k, axis=1)[:, -k, None]
                possible[own] = False
            if possible.sum() <= FEW * len(part):
                break
        query, row = np.nonzero(possible)
        exact = np.empty(len(query), np.int64)
        part = part.astype(np.int64)
        for j in range(0, len(query), 1 << 16):
            exact[j:j + (1 << 16)] = (part[query[j:j + (1 << 16)]] * whole[row[j:j + (1 << 16)]]).sum(1)
        found = index["ids"][row]
        order = np.lexsort([found, -exact, query])
        query, found, exact = query[order], found[order], exact[order]
        best = np.arange(len(query)) - np.searchsorted(query, query) < k
        out.append((query[best] + i, found[best], exact[best]))
    return tuple(np.concatenate(x) for x in zip(*out))


def top_inner_products(df: DataFrame, asked: Column, k: int = 5, scale: int = 256, key: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """The ``k`` highest inner products of each query with all other rows, exactly.

    Components are first turned into whole numbers, floor(``scale`` x component).
    ``asked`` is a condition on ``vec_id`` that selects the queries.  Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the
    smaller id.  Null vectors and those with null or non-finite components take no
    part.  Vectors are of one length; keys are unique integers.
    """
    return search_blocks(finite_vectors(df, key, vector), asked, k, SHARD_ROWS,
                         lambda ids, vec: build_segments(ids, vec, scale),
                         lambda index, ids, part: search_segments(index, ids, part, k, scale), "long",
                         F.col("score").desc())
