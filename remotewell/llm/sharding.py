"""Balanced shards from a consistent-hash ring with bounded loads.

Documents hash to points of a ring, and every shard owns many arcs of it
through its virtual nodes.  A point belongs to the next virtual node clockwise;
if that shard is full, the point goes on clockwise to the next shard with room.
Only points that overflow move away from their own shard, so a change in the
number of shards moves little more than the new shard's share.

The ring has a fixed number of points, whatever the number of documents.  Spark
totals the sizes per point, and only these totals reach the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remotewell.llm.common import key_and_text
from remotewell.llm.perfect_hash import scramble

POINTS = 1 << 15
VIRTUAL_NODES = 64
#: Halvings of the interval in which the smallest sufficient capacity lies.
STEPS = 16


def ring(shards: int, points: int = POINTS) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all virtual nodes, ascending, and the shard of each."""
    node = np.arange(shards * VIRTUAL_NODES)
    place = (scramble(node, 0) % np.uint64(points)).astype(np.int64)
    order = np.lexsort([node, place])
    return place[order], order // VIRTUAL_NODES


def place_points(weights: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each ring point, given the points' loads.

    Heavy points are placed first, so that light ones even out what is left.
    The capacity of a shard is the smallest, to a narrow margin, with which
    every point finds room.
    """
    nodes, owner = ring(shards, len(weights))
    home = np.searchsorted(nodes, np.arange(len(weights))) % len(nodes)
    order = np.argsort(-weights, kind="stable")
    order = order[weights[order] > 0]
    todo = list(zip(order.tolist(), weights[order].tolist(), home[order].tolist()))
    owners, count = owner.tolist(), len(owner)

    def place(capacity: float) -> np.ndarray | None:
        load, out = [0] * shards, owner[home]
        for point, weight, node in todo:
            for step in range(count):
                shard = owners[(node + step) % count]
                if load[shard] + weight <= capacity:
                    break
            else:
                return None
            load[shard] += weight
            out[point] = shard
        return out

    low = weights.sum() / shards
    high = low + weights.max(initial=0)  # at this capacity some shard always has room
    best = place(high)
    for _ in range(STEPS):
        if (found := place(middle := (low + high) / 2)) is None:
            low = middle
        else:
            best, high = found, middle
    return best


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with its shard (0 to ``shards`` - 1) and its slot in that shard, from 0 without gaps.

    ``size`` is the UTF-8 length of the text plus 8, the cost of an empty
    record; ``text_crc32`` is the text's checksum.  A null text counts as empty.
    Repeated rows each get a slot of their own.  Other columns are ignored.
    """
    content = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = key_and_text(docs, key, text).select(
        "doc_id", (F.octet_length(content) + 8).cast("long").alias("size"), F.crc32(content).alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id"), F.lit(POINTS)).cast("int").alias("point"))
    totals = rows.groupBy("point").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).toPandas()
    weights, counts = np.zeros(POINTS, np.int64), np.zeros(POINTS, np.int64)
    weights[totals["point"]], counts[totals["point"]] = totals["size"], totals["rows"]
    shard = place_points(weights, shards)
    table = pd.DataFrame({"point": np.arange(POINTS, dtype=np.int32), "shard": shard.astype(np.int32), "rows": counts})
    table["first"] = table.groupby("shard")["rows"].cumsum() - table["rows"]
    places = docs.sparkSession.createDataFrame(table[counts > 0][["point", "shard", "first"]],
                                               "point int, shard int, first long")
    own = F.row_number().over(Window.partitionBy("point").orderBy("doc_id", "text_crc32")) - 1
    return (rows.withColumn("own", own).join(F.broadcast(places), "point")  # at most one row per ring point
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("own")).alias("slot")))
