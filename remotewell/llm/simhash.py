"""SimHash near-duplicates through vantage-point trees.

A document's fingerprint has 64 bits, each the majority vote of its shingles'
hashes.  Fingerprints within a few bits of each other link their documents, and
linked documents form groups.

Documents with equal fingerprints are one entry from the start.  A vantage-point
tree, built from a sample, divides the entries into shards by their Hamming
distance from vantage points.  By the triangle inequality, an entry can only have
a partner across a boundary if its own distance lies within the link distance of
that boundary; only such entries visit the shards beyond it.  The tree decides
where entries meet, never whether they link: all pairs of a shard are compared.
A shard reports one link per entry to the smallest of its group, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remotewell.llm.common import key_and_text, pieces, stored
from remotewell.llm.components import connected_components

SEED = 42
#: Mean number of entries at home in a shard.
SHARD_ENTRIES = 2048
#: Sampled entries per shard from which vantage points and radii are taken.
SAMPLED = 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The fingerprint of one text: ASCII letters lower-cased, words split at ASCII white space."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(x) + 1 for x in words]) - 1
    count = max(1, len(words) - shingle + 1)
    starts = [0, *(ends[:count - 1] + 1).tolist()]
    stops = ends[min(shingle, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, stops)), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for i in range(0, count, 1 << 14):
        bits = np.unpackbits(hashes[i:i + (1 << 14)].astype(">u8").view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes())


def fingerprints(docs: DataFrame, shingle: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``code``, the fingerprint as a signed 64-bit integer; a text without words has 0."""
    rows = key_and_text(docs, key, text).withColumn("doc_id", F.col("doc_id").cast("long"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 1024):
            codes = np.fromiter((fingerprint(x.as_py(), shingle) for x in batch["text"]), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "code": codes.view(np.int64)})

    return rows.mapInArrow(hashed, "doc_id long, code long")


def distance(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def vantage_tree(sample: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Vantage point and radius of each inner node; the children of node i are 2i + 1 (inside) and 2i + 2.

    Of several candidates the vantage point with the most spread-out distances is taken,
    as the fewest entries then lie near its boundary.
    """
    points, radii = np.zeros(2 ** depth - 1, np.uint64), np.zeros(2 ** depth - 1, np.int64)
    held = {0: sample}
    for node in range(len(points)):
        own = held.pop(node)
        if not len(own):
            own = sample[:1]
        tried = own[:: max(1, len(own) // 8)][:8]
        far = distance(own[None, :], tried[:, None])
        best = int(far.std(1).argmax())
        points[node], radii[node] = tried[best], np.sort(far[best])[(len(own) - 1) // 2]
        inside = far[best] <= radii[node]
        held[2 * node + 1], held[2 * node + 2] = own[inside], own[~inside]
    return points, radii


def route(codes: np.ndarray, points: np.ndarray, radii: np.ndarray, bits: int) -> tuple[np.ndarray, ...]:
    """(entry, shard, at home) for every shard an entry is at home in or visits.

    Of two entries that link across a boundary, the inner one visits the outer side.
    """
    entry, node, home = np.arange(len(codes)), np.zeros(len(codes), np.int64), np.ones(len(codes), bool)
    while len(points) and node[0] < len(points):
        far = distance(codes[entry], points[node]).astype(np.int64)
        inside = far <= radii[node]
        # A visitor looks for partners on both sides; an entry at home only beyond its own boundary.
        near_in = ~home & ~inside & (far - bits <= radii[node])
        near_out = inside & (far + bits > radii[node])
        entry, node, home = (np.concatenate(x) for x in (
            (entry, entry[near_in], entry[near_out]),
            (2 * node + np.where(inside, 1, 2), 2 * node[near_in] + 1, 2 * node[near_out] + 2),
            (home, home[near_in], np.zeros(int(near_out.sum()), bool))))
    return entry, node - len(points), home


def group(codes: np.ndarray, ids: np.ndarray, home: int, bits: int) -> np.ndarray:
    """The smallest id each entry is linked to within a shard, the first ``home`` entries being at home.

    Compares every entry at home with all entries, a block of rows at a time.
    """
    order = np.argsort(ids, kind="stable")
    label = np.empty(len(ids), np.int64)
    label[order] = np.arange(len(ids))
    for i in range(0, home, 128):
        near = distance(codes[i:min(home, i + 128), None], codes[None, :]) <= bits
        for row in np.flatnonzero(near.sum(1) > 1):
            labels = label[near[row]]
            if (least := labels.min()) != labels.max():
                joined = np.zeros(len(ids), bool)
                joined[labels] = True
                label[joined[label]] = least
    return ids[order][label]


def links(entries: DataFrame, bits: int) -> DataFrame:
    """``a``, ``b``: links that join all entries (``id``, ``code``, distinct codes) within ``bits`` bits."""
    count = entries.count()
    depth = max(0, int(np.ceil(np.log2(max(1, count) / SHARD_ENTRIES))))
    points, radii = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    if depth:
        # The sample, and so the tree, is a small fixed part of the entries.
        every = max(1, SHARD_ENTRIES // SAMPLED)
        sample = entries.where(F.pmod(F.xxhash64("code"), F.lit(every)) == 0).select("code").toPandas()["code"]
        points, radii = vantage_tree(np.sort(sample.to_numpy(np.int64)).view(np.uint64), depth)

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch["code"].to_numpy()
            entry, shard, home = route(codes.view(np.uint64), points, radii, bits)
            yield pa.RecordBatch.from_pydict({"shard": pa.array(shard, pa.int32()), "home": home,
                                              "id": batch["id"].take(pa.array(entry)), "code": codes[entry]})

    def linked(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("home", ascending=False, kind="stable")
        ids = shard["id"].to_numpy(np.int64)
        least = group(shard["code"].to_numpy(np.int64).view(np.uint64), ids, int(shard["home"].sum()), bits)
        return pd.DataFrame({"a": ids, "b": least})[ids != least]

    spread = entries.mapInArrow(routed, "shard int, home boolean, id long, code long")
    return spread.groupBy("shard").applyInPandas(linked, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = 3, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Every document with its fingerprint (16 hexadecimal digits) and group.

    Fingerprints that differ in at most ``bits`` bits link their documents;
    ``component_id`` is the smallest key a document reaches over any number of
    links, its own included.  Null and empty texts have fingerprint 0 and link
    like any other.  Repeated rows fall into one group.  Keys are integers; a null
    key keeps its row, and its group takes the smallest key that isn't null.
    """
    codes = stored(fingerprints(docs, shingle, key, text), "simhash_fingerprints")
    entries = codes.groupBy("code").agg(F.min("doc_id").alias("id")).where("id is not null")
    groups = connected_components(links(entries, bits))
    named = entries.join(groups, "id", "left").select("code", F.coalesce("component", "id").alias("component_id"))
    # Stored, so that the last join shuffles both sides for itself and Spark can split a large group of copies.
    named = stored(named, "simhash_groups")
    return codes.join(named, "code", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")
